"""Line-first quality rules: clean a text line by line, then judge what is left."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame

from inboxlens.llm.common import map_slices

SYMBOLS = "#*$%&|<>"
SENTENCE_MARKS = (".", "!", "?", "…", "。", "！", "？", "؟", "۔", "।", "॥", "։", "።", "។", "။", "՞", "՜")
SENTENCE_ENDS = (*SENTENCE_MARKS, ":", ";", '"', "'", "”", "’", "»", ")", "]")

# Phrases of lines that pages repeat around their content: licences, rights, cookies, sharing.
BOILERPLATE = (
    "accept all cookies", "all rights reserved", "click here", "cookie policy", "copyright (c)", "copyright ©",
    "enable javascript", "licensed under", "lorem ipsum", "privacy policy", "public license", "read more",
    "released under the", "share this", "sign up for", "subscribe to our", "terms of service", "terms of use",
    "this site uses cookies",
)

MEASURES = {"n_words": "long", "word_chars": "long", "n_symbols": "long", "n_dup_lines": "long",
            "n_repeat_words": "long", "base_failed": "boolean", "kept": "boolean"}


def clean_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    min_words: int = 50, max_repeated: int = 50, max_lost: int = 50,
                    with_text: bool = True) -> DataFrame:
    """Measure every text, remove its bad lines and reject it if too much was lost.

    A line is bad if it is a menu, full of symbols, shouted, long without the end of a
    sentence (in texts that mark any), one phrase over and over, a copy of an earlier line, or boilerplate: phrases
    of ``BOILERPLATE`` make up at least a quarter of its words. A document
    fails the base rules with fewer than ``min_words`` words or with over ``max_repeated``
    percent of its words in repeated three-word windows. It is kept if it passes them and
    its bad lines hold at most ``max_lost`` percent of its word characters.

    Returns the id, the measures, ``base_failed`` and ``kept`` per row, and with
    ``with_text`` all other columns too, the text without its bad lines. Words are runs of
    characters other than ASCII white space. A null text has no words: it fails the base
    rules and stays null. Repeated rows are judged one by one. Input columns named like a
    measure are replaced by it.
    """
    keep = docs.columns if with_text else [id_column]
    makes = MEASURES | ({text_column: "string"} if with_text else {})

    def start():
        def judge(texts: list[str | None]) -> dict[str, list]:
            rows = []
            for text in texts:
                found = measure(text)
                cleaned, lost = clean_lines(text)
                failed = (found["n_words"] < min_words
                          or 100 * found["n_repeat_words"] > max_repeated * found["n_words"])
                found["base_failed"] = failed
                found["kept"] = not failed and 100 * lost <= max_lost * found["word_chars"]
                found[text_column] = cleaned
                rows.append(found)
            return {name: [row[name] for row in rows] for name in makes}
        return judge

    return map_slices(docs, [text_column], makes, start, keep)


def measure(text: str | None) -> dict[str, int]:
    """The counts of one text: words, their characters, symbols, repeated lines and phrases."""
    raw = (text or "").encode()
    words = raw.split()
    lines = [line for line in raw.split(b"\n") if line.strip()] if b"\n" in raw else []
    return {
        "n_words": len(words),
        "word_chars": len(text or "") - sum(map(raw.count, (b" ", b"\t", b"\n", b"\v", b"\f", b"\r"))),
        "n_symbols": sum(raw.count(symbol) for symbol in SYMBOLS.encode()),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": repeated_words(words),
    }


def repeated_words(words: list[bytes] | list[str]) -> int:
    """Words that lie in a three-word window found at least twice."""
    seen = Counter(windows := list(zip(words, words[1:], words[2:])))
    if len(seen) == len(windows):
        return 0
    total, end = 0, 0
    for at, window in enumerate(windows):
        if seen[window] > 1:
            total += at + 3 - max(at, end)
            end = at + 3
    return total


def clean_lines(text: str | None) -> tuple[str | None, int]:
    """The text without its bad lines, and how many word characters they held."""
    if text is None:
        return None, 0
    good, seen, lost = [], set(), 0
    noticed = boilerplate_words(text) > 0
    marked = any(mark in text for mark in SENTENCE_MARKS)
    for line in text.split("\n"):
        words = line.split()
        if words and (line in seen or is_bad(line, words, marked) or noticed and 4 * boilerplate_words(line) >= len(words)):
            lost += sum(map(len, words))
        else:
            good.append(line)
            seen.add(line)
    return ("\n".join(good) if lost else text), lost


def is_bad(line: str, words: list[str], marked: bool = True) -> bool:
    """Whether a line is no part of running text, which ends its sentences with marks if ``marked``."""
    n = len(words)
    symbols = sum(map(line.count, SYMBOLS))
    if symbols > 1 and 5 * symbols > n:  # a menu, table or line noise
        return True
    if n >= 5 and (line.isupper() or is_one_phrase(words)):  # shouted, or one phrase again and again
        return True
    return marked and n >= 15 and not any(word.endswith(SENTENCE_ENDS) for word in words)  # no sentence ends in it


def is_one_phrase(words: list[str]) -> bool:
    """Whether few words make up the line and one in 50 begins the same three-word window.

    In running text of any length, no three words are nearly that frequent.
    """
    n = len(words)
    return 4 * len(set(words)) < n and 50 * max(Counter(zip(words, words[1:], words[2:])).values()) >= n


def boilerplate_words(text: str) -> int:
    """How many words the boilerplate phrases in a text have."""
    lowered = text.lower()
    return sum(lowered.count(phrase) * (phrase.count(" ") + 1) for phrase in BOILERPLATE)
