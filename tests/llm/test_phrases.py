"""Collocations against a plain count of all phrases, on small made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from inboxlens.llm import phrases


def brute_force(rows: list[tuple], least: int, most: int) -> list[tuple]:
    counts, totals = defaultdict(Counter), Counter()
    for _, text, lang in rows:
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            words = re.findall("[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, 6):
                counts[lang or "und"].update(tuple(words[k:k + size]) for k in range(len(words) - size + 1))
    result = []
    for lang, found in counts.items():
        frequent = {phrase: times for phrase, times in found.items() if len(phrase) > 1 and times >= least}
        inside = {longer[k:k + size] for longer, times in frequent.items() for size in range(2, len(longer))
                  for k in range(len(longer) - size + 1) if times >= found[longer[k:k + size]]}
        scored = []
        for phrase, a in frequent.items():
            if phrase not in inside:
                n = totals[lang]
                score, _, l, r = min((1000 * a * n // (found[phrase[:k]] * found[phrase[k:]]), k, found[phrase[:k]],
                                      found[phrase[k:]]) for k in range(1, len(phrase)))
                scored.append((-score, -a, " ".join(phrase).encode(), l, r, n))
        for rank, (score, a, phrase, l, r, n) in enumerate(sorted(scored)[:most], 1):
            result.append((lang, rank, phrase.decode(), -a, l, r, n, -score))
    return result


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(9)
    words = [*"the of and river stone lamp winter paper New york İx é 中文 \x1c \x00 x\xa0y".split(" "), "a"]
    texts = [None, "", " \t ", "...", "one", "x " * 5000]
    for _ in range(500):
        text = "".join(draw.choice(words) + draw.choice([" ", " ", " ", "  ", "\t", ", ", ".", "\n", "\r\n", "\f"])
                       for _ in range(draw.randrange(60)))
        texts.append(text + draw.choice(["", "the quick brown fox jumps over it", " New York City\n" * 3]))
    made = [(k, text, draw.choice(["en", "de", None, "und"])) for k, text in enumerate(texts)]
    return made + made[-5:]


@pytest.mark.parametrize("bits", [64, 11])
def test_collocations_match_a_plain_count(spark, monkeypatch, rows, bits):
    # With 11 bits, nearly all fingerprints belong to several phrases.
    monkeypatch.setattr(phrases, "FINGERPRINT_BITS", bits)
    monkeypatch.setattr(phrases, "CHUNK_WORDS", 700)
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    want = brute_force(rows, 4, 30)
    assert len(want) > 60
    assert sorted(map(tuple, phrases.collocations(docs, least=4, most=30).collect())) == sorted(want)


def test_scores_are_exact_beyond_64_bits(spark, monkeypatch):
    n, a, l, r = 9 * 10**17 + 7, 8 * 10**16 + 3, 8 * 10**16 + 9, 8 * 10**16 + 5
    counts = spark.createDataFrame([("en", "", 0, n), ("en", "a b", 2, a), ("en", "a", 1, l), ("en", "b", 1, r)],
                                   "lang string, phrase string, words long, times long")
    monkeypatch.setattr(phrases, "frequent_phrases", lambda *_: counts)
    assert phrases.collocations(None).first().score == 1000 * a * n // (l * r)


def test_collocations_of_an_empty_table(spark):
    assert phrases.collocations(spark.createDataFrame([], "doc_id long, text string, lang string")).count() == 0
