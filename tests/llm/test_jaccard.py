"""Similar documents against all pairs, on small made-up texts."""

from __future__ import annotations

import random

import pytest

from inboxlens.llm import jaccard


def brute_force(texts: list[str | None], size: int, percent: int) -> list[tuple[int, int, int]]:
    sets = []
    for text in texts:
        words = (text or "").encode().lower().split()
        count = max(len(words) - size + 1, min(1, len(words)))
        sets.append({tuple(words[at:at + size]) for at in range(count)})
    label = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and label[a] != label[b]:
                old, new = max(label[a], label[b]), min(label[a], label[b])
                label = [new if at == old else at for at in label]
    return [(k, len(s), c) for k, (s, c) in enumerate(zip(sets, label))]


def changed(draw: random.Random, words: list[str], edits: int) -> str:
    words = list(words)
    for _ in range(edits):
        words[draw.randrange(len(words))] = f"w{draw.randrange(10**6)}"
    return " ".join(words)


@pytest.mark.parametrize("block", [4, 512])
def test_similar_documents_match_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(jaccard, "BLOCK_SHARES", block)
    draw = random.Random(5)
    passage = [f"p{k}" for k in range(60)]  # shared by texts that are otherwise different
    texts = [None, "", " \n", "One", "one", "two words", "a b c d", "a b c d", "x " * 3000, "x " * 2999 + "y", "é b"]
    for family in range(6):
        words = [f"f{family}x{draw.randrange(10**5)}" for _ in range(draw.choice([8, 60, 200]))]
        texts += [changed(draw, words, draw.randrange(1 + len(words) // 25)) for _ in range(25)]
    texts += [" ".join(passage + [f"u{draw.randrange(10**6)}" for _ in range(draw.choice([3, 8, 12, 80]))]) for _ in range(40)]
    rows = [(k, text, "own") for k, text in enumerate(texts)]
    docs = spark.createDataFrame(rows + rows[-2:], "doc_id long, text string, print string")
    want = brute_force(texts, 4, 85)
    assert 20 < len({c for *_, c in want}) < len(texts) - 20
    got = jaccard.similar_documents(docs).collect()
    assert sorted(map(tuple, got)) == sorted(want + want[-2:])


def test_similar_documents_of_an_empty_table_and_without_ids(spark):
    kind = "doc_id long, text string"
    assert jaccard.similar_documents(spark.createDataFrame([], kind)).count() == 0
    docs = spark.createDataFrame([(None, "a b"), (None, "c d e f g"), (7, "a b"), (None, None)], kind)
    got = {tuple(row) for row in jaccard.similar_documents(docs).collect()}
    assert got == {(None, 1, 7), (None, 2, None), (7, 1, 7), (None, 0, None)}
