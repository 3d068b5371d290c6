"""The corpus pipeline over odd documents made up for the test, down to the ids of every sequence."""

from __future__ import annotations

import os
import random
from collections import Counter

import pytest

import corpus_pipeline
from inboxlens.llm.tokens import word_encoder

PARTS = {"a": ["sch", "ung", "ein", "ver"], "b": ["tion", "eau", "ou", "qui"]}


@pytest.fixture(scope="module")
def docs(spark):
    draw = random.Random(3)

    def prose(lang: str, words: int = 90) -> str:
        return " ".join("".join(draw.choices(PARTS[lang], k=3)) + "." * (k % 9 == 8) for k in range(words))

    rows = [(k, prose("ab"[k % 2], 3000 if k == 7 else 90), "ab"[k % 2], f"s{k % 3}" if k % 7 else None) for k in range(80)]
    rows += [(100 + k, rows[k][1], rows[k][2], "copies") for k in range(9)]
    rows += [(200, None, "a", "s0"), (201, "", None, None), (202, " \n", "b", "s1"), (203, "½", None, "s1")]
    rows += rows[:3]  # repeated rows
    # The last columns have names that operators use for their own.
    return spark.createDataFrame([(*row, 1, 2, 3, "own") for row in rows],
                                 "doc_id long, text string, lang string, source string, first int, copy int, kept int, score string")


def test_every_stage_takes_odd_and_empty_tables(spark, docs):
    for table, some in ((docs, True), (docs.limit(0), False)):
        for name, stage in corpus_pipeline.STAGES:
            made = stage(spark, table, "")
            assert (made.count() > 0) == some, name
            assert name == "packing" or made.columns == docs.columns
            if name == "quality" and some:
                assert {tuple(row) for row in made.select("first", "copy", "kept", "score").distinct().collect()} == {(1, 2, 3, "own")}


def test_sequences_hold_every_placed_document(spark, docs, tmp_path):
    docs.write.parquet(f"{tmp_path}/in/documents.parquet")
    placed = corpus_pipeline.run(spark, f"{tmp_path}/in", f"{tmp_path}/out").cache()
    sequences = {row.sequence_id: row.ids for row in corpus_pipeline.training_sequences(spark, f"{tmp_path}/out", placed).collect()}
    rows = placed.collect()
    assert {row.sequence_id for row in rows} == set(sequences)
    assert sum(row.length for row in rows) * 4 == sum(map(len, sequences.values()))
    mixed = spark.read.parquet(corpus_pipeline.stage_path(f"{tmp_path}/out", "source mix")).collect()
    assert max(Counter(row.doc_id for row in mixed).values()) > 1  # the mix repeats documents
    encoder = word_encoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = {row.doc_id: encoder.encode(row.text) + bytes(4) for row in mixed}
    for row in rows:
        at = row.offset * 4
        assert sequences[row.sequence_id][at:at + row.length * 4] == ids[row.doc_id][row.start * 4:(row.start + row.length) * 4]
