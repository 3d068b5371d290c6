"""Count the tokens of every text without tokenizing it: each distinct word is counted once."""

from __future__ import annotations

import re
from collections import Counter
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inboxlens.llm.common import map_slices

# Words with their spaces, and line breaks.
WORD = re.compile(r"\n+| *[^ \n]+| +")
# Frequent words are counted beforehand and sent to every task: so many, found in so many documents.
FREQUENT_WORDS = 100_000
SAMPLE_ROWS = 10_000


@cache
def _model(model_file: str):
    """The process's sentencepiece model; raises an error if a piece could reach across words."""
    from sentencepiece import SentencePieceProcessor
    model = SentencePieceProcessor(model_file=model_file)
    pieces = map(model.id_to_piece, range(model.vocab_size()))
    if any("▁" in piece.lstrip("▁") or "\n" in piece for piece in pieces):
        raise ValueError(f"{model_file} has pieces across words, so their counts don't add up")
    return model


def piece_counts(model_file: str, words: list[str]) -> list[int]:
    """The pieces of each word inside a text; its spaces belong to it."""
    model = _model(model_file)
    # A line break before the word keeps the space that the model puts before a text apart.
    alone = len(model.encode("\n"))
    return [len(ids) - alone for ids in model.encode(["\n" + word for word in words], num_threads=1)]


def words_of(text: str | None) -> Counter:
    """How often each word is in a text; the model puts a space before the first, and takes ▁ for one."""
    return Counter(WORD.findall(" " + text.replace("▁", " "))) if text else Counter()


def count_tokens(docs: DataFrame, model_file: str, limit: int = 4096, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """Bytes (UTF-8) and tokens per document, and whether it has more than ``limit`` tokens.

    Tasks count the words of each document. Words that a bounded sample shows to be frequent
    have their pieces counted beforehand. The rows of any other word are brought together, so
    that its pieces are counted once and joined to all of them, and summed by document. Null and empty texts have no
    tokens. Rows that share an id count as one document.
    """
    spark = docs.sparkSession
    docs = docs.select(id_column, text_column)
    kind = docs.schema[id_column].dataType.typeName()

    @F.pandas_udf("long")
    def pieces(words: pd.Series) -> pd.Series:
        which, distinct = pd.factorize(words)
        return pd.Series(np.array(piece_counts(model_file, distinct.tolist()), "i8")[which])

    def sample_words():
        def count(texts):
            total = Counter()
            for text in texts:
                total.update(words_of(text))
            return {"word": list(total), "times": list(total.values())}
        return count

    share = min(1.0, SAMPLE_ROWS / max(1, docs.count()))
    frequent = (map_slices(docs.sample(share, seed=1), [text_column], {"word": "string", "times": "long"}, sample_words)
                .groupBy("word").agg(F.sum("times").alias("times")).where("times > 1")
                .orderBy(F.desc("times"), "word").limit(FREQUENT_WORDS).withColumn("pieces", pieces("word")))
    known = spark.sparkContext.broadcast({row.word: row.pieces for row in frequent.select("word", "pieces").collect()})

    def start():
        counted = known.value

        def count(keys, texts):
            made = {name: [] for name in ("key", "word", "times", "n_bytes", "known")}
            for key, text in zip(keys, texts):
                rest, total = [], 0
                for word, times in words_of(text).items():
                    if (pieces := counted.get(word)) is None:
                        rest.append((word, times))
                    else:
                        total += pieces * times
                # The document's own figures travel with its first word.
                rest = rest or [(f"\n{key}", 0)]
                made["key"] += [key] * len(rest)
                made["word"] += [word for word, _ in rest]
                made["times"] += [times for _, times in rest]
                made["n_bytes"] += [len((text or "").encode())] + [0] * (len(rest) - 1)
                made["known"] += [total] + [0] * (len(rest) - 1)
            return made
        return count

    rows = map_slices(docs, [id_column, text_column],
                      {"key": kind, "word": "string", "times": "long", "n_bytes": "long", "known": "long"},
                      start).repartition("word").sortWithinPartitions("word").withColumn("pieces", pieces("word"))
    tokens = F.sum(F.col("times") * F.col("pieces") + F.col("known"))
    return (rows.groupBy(F.col("key").alias(id_column))
            .agg(F.sum("n_bytes").alias("n_bytes"), tokens.alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > limit))
