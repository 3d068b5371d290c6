"""Phrases whose words stand together more often than chance, counted by Rabin-Karp fingerprints."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from inboxlens.llm.common import number_filter, passes, saved

MOST_WORDS = 5
CHUNK_WORDS = 1_000_000  # words whose phrases a task counts before it passes the counts on
WORDS_KEPT = 500_000  # words whose hashes a task keeps
FINGERPRINT_BITS = 64
BASE, CHECK_BASE = 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F  # odd, so they have inverses modulo 2**64

# A-Z become lower-case, a tab a space, and marks that end a piece a full stop.
_PLAIN = bytes(ord(".") if chr(c) in ",;:!?\n\v\f\r" else c for c in range(256)).lower().replace(b"\t", b" ")


def pieces(text: str | None) -> list[bytes]:
    """The words of a text, with a full stop wherever a piece ends."""
    return (text or "").encode().translate(_PLAIN).replace(b".", b" . ").split()


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= WORDS_KEPT:
            self.clear()
        self[word] = value = xxhash.xxh64_intdigest(word)
        return value


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ values >> np.uint64(29)


class Chunk:
    """The words of several documents in a row, with fingerprints of all phrases in them."""

    def __init__(self, hashes: _WordHashes, documents: list[tuple[str | None, list[bytes]]],
                 bits: int = 64):
        self.mask = np.uint64(2**bits - 1)
        lengths = np.array([len(words) + 1 for _, words in documents])
        self.document = np.repeat(np.arange(len(documents)), lengths)
        self.start = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        salts = np.array([xxhash.xxh64_intdigest(lang or "und") for lang, _ in documents], "u8")
        self.salt = salts[self.document]
        words = [word for _, words in documents for word in [*words, b"."]]
        values = np.fromiter(map(hashes.__getitem__, words), "u8", len(words))
        ends = values == np.uint64(hashes[b"."])
        self.ends = np.concatenate([[0], np.cumsum(ends)])
        self.sums = {base: self._sums(values, base) for base in (BASE, CHECK_BASE)}

    @staticmethod
    def _sums(values: np.ndarray, base: int) -> tuple[np.ndarray, np.ndarray]:
        """Prefix sums of a polynomial over the words, and the factor that moves each place to the start."""
        powers, back = (np.cumprod(np.concatenate([np.ones(1, "u8"), np.full(len(values) - 1, by, "u8")]))
                        for by in (base, pow(base, -1, 2**64)))
        return np.concatenate([np.zeros(1, "u8"), np.cumsum(values * powers)]), back

    def whole(self, words: int) -> np.ndarray:
        """The places where a phrase of so many words begins."""
        return np.flatnonzero(self.ends[words:] == self.ends[:len(self.ends) - words])

    def fingerprints(self, at: np.ndarray, words: int, base: int = BASE) -> np.ndarray:
        """The same number for the same words of the same language, wherever they stand."""
        sums, back = self.sums[base]
        found = _mixed(_mixed((sums[at + words] - sums[at]) * back[at] + np.uint64(words)) + self.salt[at])
        return found & self.mask if base == BASE else found


def _map_chunks(docs: DataFrame, schema: str, of_chunk: Callable) -> DataFrame:
    """Apply a function from (chunk, ids) to a record batch to documents (id, lang, text)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = _WordHashes()
        documents, ids, words = [], [], 0
        for batch in batches:
            for at in range(0, batch.num_rows, 64):
                part = batch.slice(at, 64)
                for key, lang, text in zip(part.column(0), part.column(1).to_pylist(), part.column(2).to_pylist()):
                    documents.append((lang, pieces(text)))
                    ids.append(key)
                    words += len(documents[-1][1]) + 1
                    if words >= CHUNK_WORDS:
                        yield of_chunk(Chunk(hashes, documents, FINGERPRINT_BITS), ids)
                        documents, ids, words = [], [], 0
        if documents:
            yield of_chunk(Chunk(hashes, documents, FINGERPRINT_BITS), ids)

    return docs.mapInArrow(run, schema)


def _frequent_pairs(docs: DataFrame, least: int) -> DataFrame:
    """The fingerprints of pairs of words found at least ``least`` times."""
    def count(chunk: Chunk, ids: list) -> pa.RecordBatch:
        prints, times = np.unique(chunk.fingerprints(chunk.whole(2), 2), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(prints.view("i8")), pa.array(times)], names=["print", "times"])

    # Counts were summed by chunk, so the rows go to their tasks as they are.
    return (_map_chunks(docs, "print long, times long", count).repartition("print")
            .groupBy("print").agg(F.sum("times").alias("times")).where(F.col("times") >= least))


def _phrase_places(chunk: Chunk, pairs: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Where phrases of 1 to 5 words begin, if all pairs of words in them may be frequent."""
    yield 1, chunk.whole(1)
    two = chunk.whole(2)
    frequent = np.zeros(len(chunk.start) + MOST_WORDS, bool)
    frequent[two] = passes(pairs, chunk.fingerprints(two, 2))
    at = np.flatnonzero(frequent)
    for words in range(2, MOST_WORDS + 1):
        yield words, at
        at = at[frequent[at + words - 1]]


def _counted(docs: DataFrame, pairs: Broadcast, least: int) -> DataFrame:
    """Counts by fingerprint, with one place where each phrase stands and the range of a second fingerprint.

    The phrase of no words stands for all words of a language.
    """
    kind = docs.schema[0].dataType

    def count(chunk: Chunk, ids: list) -> pa.RecordBatch:
        parts = []
        for words, at in _phrase_places(chunk, pairs.value):
            for size in (0, 1) if words == 1 else (words,):
                prints = chunk.fingerprints(at, size)
                order = np.argsort(prints, kind="stable")
                starts = np.flatnonzero(np.diff(prints[order], prepend=~prints[order[:1]]))
                checks = chunk.fingerprints(at, size, CHECK_BASE).view("i8")[order]
                first = at[order[starts]]
                parts.append((prints[order[starts]].view("i8"), np.full(len(starts), size),
                              np.diff(starts, append=len(order)),
                              *(f.reduceat(checks, starts) if len(starts) else checks for f in (np.minimum, np.maximum)),
                              chunk.document[first], chunk.start[first]))
        prints, sizes, times, low, high, document, start = map(np.concatenate, zip(*parts))
        keys = pa.array([key.as_py() for key in ids], ids[0].type)
        return pa.RecordBatch.from_arrays(
            [*map(pa.array, (prints, sizes, times, low, high)), keys.take(pa.array(document)), pa.array(start)],
            names=["print", "words", "times", "low", "high", "doc", "start"])

    rows = _map_chunks(docs, f"print long, words long, times long, low long, high long, doc {kind.simpleString()}, start long",
                       count)
    return rows.repartition("print", "words").groupBy("print", "words").agg(
        F.sum("times").alias("times"), F.min("low").alias("low"), F.max("high").alias("high"),
        F.min(F.struct("doc", "start")).alias("place")).where(F.col("times") >= least)


def _texts(docs: DataFrame, counted: DataFrame) -> DataFrame:
    """Rows (lang, phrase, words, times): each counted phrase read from the document where it stands."""
    places = counted.groupBy(F.col("place.doc").alias("doc")).agg(
        F.collect_list(F.struct("print", "words", "times", F.col("place.start").alias("start"))).alias("phrases"))
    rows = docs.toDF("id", "lang", "text").join(places, F.col("id").eqNullSafe(F.col("doc"))).select("lang", "text", "phrases")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = _WordHashes()
        for batch in batches:
            for row in (row for at in range(batch.num_rows) for row in batch.slice(at, 1).to_pylist()):
                words = pieces(row["text"])
                chunk = Chunk(hashes, [(row["lang"], words)], FINGERPRINT_BITS)
                made = []
                for found in row["phrases"]:
                    at, size = found["start"], found["words"]
                    # Documents may share an id: only the one that has the phrase counts.
                    if at + size <= len(words) and chunk.fingerprints(np.array([at]), size).view("i8")[0] == found["print"]:
                        phrase = b" ".join(words[at:at + size]).decode()
                        made.append((found["print"], row["lang"] or "und", phrase, size, found["times"]))
                yield pa.RecordBatch.from_pylist(
                    [dict(zip(schema.names, values)) for values in made], schema=schema)

    schema = pa.schema([("print", pa.int64()), ("lang", pa.string()), ("phrase", pa.string()), ("words", pa.int64()),
                        ("times", pa.int64())])
    found = rows.mapInArrow(run, "print long, lang string, phrase string, words long, times long")
    return found.dropDuplicates(["print", "words"]).drop("print")


def _recounted(docs: DataFrame, pairs: Broadcast, clashes: DataFrame, least: int) -> DataFrame:
    """Phrases whose fingerprints are those of other phrases too, counted by their words."""
    wanted = number_filter(clashes, "print")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = _WordHashes()
        for batch in batches:
            for row in (row for at in range(batch.num_rows) for row in batch.slice(at, 1).to_pylist()):
                words = pieces(row["text"])
                chunk = Chunk(hashes, [(row["lang"], words)], FINGERPRINT_BITS)
                made = []
                for size, at in _phrase_places(chunk, pairs.value):
                    for size in (0, 1) if size == 1 else (size,):
                        prints = chunk.fingerprints(at, size)
                        passed = passes(wanted.value, prints)
                        made += [(own, row["lang"] or "und", b" ".join(words[k:k + size]).decode(), size)
                                 for own, k in zip(prints[passed].view("i8").tolist(), at[passed])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(values, kind) for values, kind in
                     zip(zip(*made) if made else [[]] * 4, (pa.int64(), pa.string(), pa.string(), pa.int64()))],
                    names=["print", "lang", "phrase", "words"])

    return (docs.toDF("id", "lang", "text").select("lang", "text")
            .mapInArrow(run, "print long, lang string, phrase string, words long")
            .groupBy("print", "lang", "phrase", "words").agg(F.count("*").alias("times"))
            .join(clashes, ["print", "words"], "left_semi").drop("print").where(F.col("times") >= least))


def frequent_phrases(docs: DataFrame, least: int = 100, id_column: str = "doc_id", text_column: str = "text",
                     lang_column: str = "lang") -> DataFrame:
    """Rows (lang, phrase, words, times): phrases of 1 to 5 words found at least ``least`` times.

    Words are lower-cased (A-Z); phrases do not reach across punctuation or line ends. The
    phrase of no words counts all words of a language. Tasks count by fingerprints, first pairs
    of words, then the longer phrases made of frequent pairs alone. Only frequent phrases are
    read from their documents. Where a second fingerprint shows that different phrases
    share the first, they are counted again by their words.
    """
    docs = docs.select(id_column, lang_column, text_column)
    pairs = number_filter(_frequent_pairs(docs, least), "print")
    counted = saved(_counted(docs, pairs, least), "phrases")
    found = _texts(docs, counted.where("low = high"))
    clashes = counted.where("low < high").select("print", "words")
    if not clashes.isEmpty():
        found = found.unionByName(_recounted(docs, pairs, clashes, least))
    return saved(found, "phrases")


def _part(start: Column | int, length: Column | int) -> Column:
    return F.array_join(F.slice("parts", start, length), " ")


def collocations(docs: DataFrame, least: int = 100, most: int = 2000, id_column: str = "doc_id",
                 text_column: str = "text", lang_column: str = "lang") -> DataFrame:
    """The phrases of 2 to 5 words in each language that hold together best.

    A phrase found ``a`` times is cut in two after each word; with ``l`` and ``r`` the counts of
    the parts and ``n`` all words of the language, the cut scores floor(1000 * a * n / (l * r)).
    The lowest score counts, ties to the earliest cut. Phrases that only occur within one longer
    frequent phrase are left out. Returns the first ``most`` of every language (lang, rank, phrase,
    a, l, r, n, score), by score, count and phrase. Null languages are ``und``; null texts are
    empty; repeated rows count again.
    """
    found = frequent_phrases(docs, least, id_column, text_column, lang_column)
    totals = found.where("words = 0").select("lang", F.col("times").alias("n"))
    phrases = found.where("words > 1").withColumnRenamed("times", "a").withColumn("parts", F.split("phrase", " "))
    counts = found.where("words > 0").select("lang", "phrase", "times")

    inside = phrases.where("words > 2").select(
        "lang", "a", "parts", "words", F.explode(F.expr("sequence(2L, words - 1)")).alias("length")).select(
        "lang", "a", "parts", "length", F.explode(F.expr("sequence(1L, words - length + 1)")).alias("start"))
    longer = (inside.select("lang", _part(F.col("start").cast("int"), F.col("length").cast("int")).alias("phrase"), "a")
              .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    kept = phrases.join(longer, ["lang", "phrase"], "left").where("longer IS NULL OR longer < a")

    cut = F.col("cut").cast("int")
    cuts = (kept.select("lang", "phrase", "a", "parts", F.explode(F.expr("sequence(1L, words - 1)")).alias("cut"))
            .select("lang", "phrase", "a", "cut", _part(1, cut).alias("left"),
                    _part(cut + 1, F.size("parts") - cut).alias("right"))
            .join(counts.toDF("lang", "left", "l"), ["lang", "left"])
            .join(counts.toDF("lang", "right", "r"), ["lang", "right"])
            .join(F.broadcast(totals), "lang"))  # one row for each language
    whole = "cast(({0}) as decimal(19, 0))"
    above = F.expr(f"cast({whole.format('a')} * {whole.format('n')} * 1000 as decimal(38, 0))")
    below = F.expr(f"cast({whole.format('l')} * {whole.format('r')} as decimal(38, 0))")
    # The remainder is exact, so what is left divides without one.
    score = ((above - above % below) / below).cast("decimal(38, 0)").cast("long")
    best = cuts.withColumn("score", score).groupBy("lang", "phrase", "a", "n").agg(
        F.min(F.struct("score", "cut", "l", "r")).alias("best")).select("lang", "phrase", "a", "n", "best.*")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))
