"""The tree of shared beginnings against a plain prefix count; all chat turns are made up for the test."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from inboxlens.llm import trie

TURNS = "conv_id long, turn long, role string, text string, depth string"


def brute_force(rows: list[tuple], others: list[int]) -> list[tuple]:
    talks = defaultdict(list, {other: [] for other in others})
    for conv_id, turn, role, text, _ in rows:
        talks[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    talks = {key: tuple((role, text) for *_, role, text in sorted(said)) for key, said in talks.items()}
    members = defaultdict(list)
    for key, said in sorted(talks.items()):
        for depth in range(len(said) + 1):
            members[said[:depth]].append(key)
    result = []
    for node, inside in members.items():
        below = [other for other in members if other[:len(node)] == node]
        parents = {other[:-1] for other in members if other}
        ends = ",".join(str(key) for key in inside if talks[key] == node)
        result.append((
            inside[0], len(node), members[node[:-1]][0] if node else None, len(inside),
            sum(len(other) == len(node) + 1 for other in below), sum(other not in parents for other in below),
            sum((len(members[other]) - 1) * len(other[-1][1].encode()) for other in below if other),
            hashlib.sha256(ends.encode()).hexdigest()))
    return result


@pytest.mark.parametrize("size", [3, 4096])
def test_tree_matches_a_plain_prefix_count(spark, monkeypatch, size):
    monkeypatch.setattr(trie, "SHARD_CONVERSATIONS", size)
    draw = random.Random(2)
    rows = []
    for key in range(60):
        for turn in range(draw.randrange(1, 7)):
            rows.append((key * 7, draw.choice([turn, turn, turn, None, 2**40]), draw.choice(["user", "user", None]),
                         draw.choice(["hi", "hi", "hi", "é" * 9, None, ""]), "own"))
    rows += rows[:9] + [(1000, turn, "user", "long", None) for turn in range(300)]
    others = [0, 5, 2000]
    turns = spark.createDataFrame(rows + [(None, 1, "user", "no conversation", None)], TURNS)
    got = trie.conversation_tree(turns, spark.createDataFrame([(k,) for k in [*others, 5, None]], "conv_id long"))
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, brute_force(rows, others)))


def test_tree_of_an_empty_table(spark):
    assert trie.conversation_tree(spark.createDataFrame([], TURNS)).count() == 0
