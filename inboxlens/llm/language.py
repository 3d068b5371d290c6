"""Language identification with a small convolutional network over bytes."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from inboxlens.llm.common import map_slices

WINDOW = 256  # bytes that the network sees at a time
WIDTHS = (2, 3, 4)  # bytes that a filter spans
FILTERS = 12  # filters per width
EMBEDDING = 8  # numbers per byte value
UNDETERMINED = "und"


def labelled_windows(docs: DataFrame, per_language: int = 500, per_document: int = 3,
                     text_column: str = "text", label_column: str = "lang", seed: int = 7) -> list[tuple[str, str]]:
    """A bounded sample of (text window, language) rows to learn from.

    At most ``per_language`` different texts of each label, chosen by their hash, give
    ``per_document`` windows each from hashed positions. Rows without label or letters
    give none.
    """
    mark = F.xxhash64(F.lit(seed), text_column)
    rows = docs.where(F.col(label_column).isNotNull() & F.col(text_column).rlike(r"\p{L}")).select(
        F.col(label_column).alias("label"), mark.alias("mark")).distinct()
    order = Window.partitionBy("label").orderBy("mark")
    chosen = rows.withColumn("place", F.row_number().over(order)).where(F.col("place") <= per_language)
    span = F.greatest(F.length("text") - WINDOW, F.lit(0)) + 1
    windows = (docs.where(F.col(label_column).isNotNull())
               .select(F.col(label_column).alias("label"), mark.alias("mark"), F.col(text_column).alias("text"))
               .join(chosen, ["label", "mark"], "left_semi")
               .dropDuplicates(["label", "mark"])
               .select("label", "mark", F.explode(F.array(*(
                   F.substring("text", (F.pmod(F.xxhash64("mark", F.lit(k)), span) + 1).cast("int"), F.lit(WINDOW))
                   for k in range(per_document)))).alias("window")))
    return [(row.window, row.label) for row in windows.orderBy("label", "mark", "window").collect()]


class LanguageModel:
    """Byte embedding, filters of several widths, max pooling and softmax."""

    def __init__(self, labels: list[str], seed: int = 7):
        draw = np.random.default_rng(seed)
        self.labels = labels
        width, filters = max(WIDTHS), FILTERS * len(WIDTHS)
        self.mask = np.repeat([[w > at for w in WIDTHS for _ in range(FILTERS)] for at in range(width)],
                              EMBEDDING, axis=0).astype("f4")
        self.weights = [array.astype("f4") for array in (
            draw.normal(0, 0.5, (256, EMBEDDING)),
            draw.normal(0, 0.25, (width * EMBEDDING, filters)) * self.mask,
            np.zeros(filters),
            draw.normal(0, 0.2, (filters, len(labels))),
            np.zeros(len(labels)))]

    def spans(self, windows: np.ndarray) -> np.ndarray:
        """The embedded bytes under the widest filter, for each of its positions."""
        embedded = self.weights[0][windows].reshape(len(windows), -1)
        spans = np.lib.stride_tricks.sliding_window_view(embedded, max(WIDTHS) * EMBEDDING, axis=1)
        return np.ascontiguousarray(spans[:, ::EMBEDDING])

    def log_chances(self, windows: np.ndarray) -> np.ndarray:
        """Log probability of each label for each row of bytes."""
        _, filters, bias, out, base = self.weights
        pooled = np.maximum((self.spans(windows) @ filters).max(axis=1) + bias, 0)
        scores = pooled @ out + base
        scores -= scores.max(axis=1, keepdims=True)
        return scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))

    def fit(self, windows: np.ndarray, labels: np.ndarray, epochs: int = 6, batch: int = 64,
            rate: float = 0.01, seed: int = 7) -> "LanguageModel":
        """Adam on the cross entropy."""
        draw = np.random.default_rng(seed)
        first = [np.zeros_like(w) for w in self.weights]
        second = [np.zeros_like(w) for w in self.weights]
        step = 0
        for _ in range(epochs):
            order = draw.permutation(len(windows))
            for at in range(0, len(order), batch):
                rows, step = order[at:at + batch], step + 1
                for w, g, m, v in zip(self.weights, self.gradients(windows[rows], labels[rows]), first, second):
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    w -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
        return self

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Gradients of the mean cross entropy, one array per array of weights."""
        table, filters, bias, out, base = self.weights
        n, spans = len(windows), self.spans(windows)
        raised = spans @ filters
        best = raised.argmax(axis=1)
        pooled = np.maximum(np.take_along_axis(raised, best[:, None], axis=1)[:, 0] + bias, 0)
        scores = pooled @ out + base
        chances = np.exp(scores - scores.max(axis=1, keepdims=True))
        chances /= chances.sum(axis=1, keepdims=True)
        chances[np.arange(n), labels] -= 1
        chances /= n
        inner = (chances @ out.T) * (pooled > 0)
        under = spans[np.arange(n)[:, None], best]  # row, filter, embedded bytes
        to_table = np.zeros_like(table)
        by_byte = (inner[:, :, None] * filters.T).reshape(n, len(bias), max(WIDTHS), EMBEDDING)
        hit = windows[np.arange(n)[:, None, None], best[:, :, None] + np.arange(max(WIDTHS))]
        np.add.at(to_table, hit, by_byte)
        return [to_table, np.einsum("nf,nfs->sf", inner, under) * self.mask, inner.sum(axis=0),
                pooled.T @ chances, chances.sum(axis=0)]


def text_windows(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All texts cut into rows of ``WINDOW`` bytes: rows, the text of each, and bytes in each."""
    raw = [text.lower().encode() for text in texts]
    counts = np.array([max(1, -(-len(r) // WINDOW)) for r in raw])
    rows = np.frombuffer(b"".join(r.ljust(n * WINDOW, b"\0") for r, n in zip(raw, counts.tolist())), "u1")
    owner = np.repeat(np.arange(len(raw)), counts)
    filled = np.full(len(owner), WINDOW)
    filled[np.cumsum(counts) - 1] = [max(1, len(r) - (n - 1) * WINDOW) for r, n in zip(raw, counts.tolist())]
    return rows.reshape(-1, WINDOW), owner, filled


def train_language_model(docs: DataFrame, text_column: str = "text", label_column: str = "lang",
                         per_language: int = 500) -> LanguageModel:
    """Fit the network on a bounded sample of labelled rows (see ``labelled_windows``).

    Without any labelled text, the model knows no language and every row is undetermined.
    """
    sample = labelled_windows(docs, per_language, text_column=text_column, label_column=label_column)
    labels = sorted({label for _, label in sample})
    model = LanguageModel(labels)
    if len(labels) > 1:
        rows = np.concatenate([text_windows([text])[0][:1] for text, _ in sample])
        model.fit(rows, np.array([labels.index(label) for _, label in sample]))
    return model


def identify_language(docs: DataFrame, model: LanguageModel, text_column: str = "text",
                      keep: list[str] | None = None) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to every row.

    The whole text is cut into windows; their log probabilities, weighted by length, are
    averaged, and ``score`` is the share of the best language (0 to 1). Null texts and texts
    without a letter are ``und`` with score 0. Extra columns pass through (``keep`` names those
    wanted); columns already named ``lang_pred`` or ``score`` are replaced.
    """
    def start():
        def identify(texts: list[str | None]) -> dict[str, list]:
            labels, scores = [UNDETERMINED] * len(texts), [0.0] * len(texts)
            known = [k for k, text in enumerate(texts) if text and model.labels and any(map(str.isalpha, text))]
            if known:
                rows, owner, filled = text_windows([texts[k] for k in known])
                sums = np.zeros((len(known), len(model.labels)))
                for at in range(0, len(rows), 32):  # few at a time stay in the processor's cache
                    part = slice(at, at + 32)
                    np.add.at(sums, owner[part], model.log_chances(rows[part]) * filled[part, None])
                means = sums / np.bincount(owner, filled)[:, None]
                chances = np.exp(means - means.max(axis=1, keepdims=True))
                chances /= chances.sum(axis=1, keepdims=True)
                for k, best, row in zip(known, chances.argmax(axis=1), chances):
                    labels[k], scores[k] = model.labels[best], float(row[best])
            return {"lang_pred": labels, "score": scores}
        return identify

    return map_slices(docs, [text_column], {"lang_pred": "string", "score": "double"}, start, keep or docs.columns)
