"""Token ids of whole texts, encoding each distinct word once per process."""

from __future__ import annotations

import re
from array import array
from functools import cache
from sys import getsizeof

# A word without the punctuation after it. İ is left out: in lower case it ends with a mark that joins
# punctuation. The separators U+001C to U+001F are no white space to tokenizers.
WORD = r"(?:[A-Za-zÀ-ÖØ-öø-įı-ɏ]++(?=[.,;:!?])|[\S\x1c-\x1f]++)"
WITH_SPACE = re.compile(rf"[^\S\x1c-\x1f]*+{WORD}|\s+")
WITHOUT_SPACE = re.compile(WORD)
# What a dictionary needs for an entry, besides its key and value.
ENTRY_BYTES = 100


class WordEncoder(dict):
    """Ids of texts as little-endian unsigned 32-bit numbers.

    A text is cut where white space follows other characters, and between a letter and
    punctuation. Tokenizers that start a new word there (byte-level and word-end BPE do) give
    the same ids for the parts as for the whole. Where the tokenizer ignores white space or
    case, so do the words. The ids of the last words are kept: up to ``most`` bytes of
    them (and one word), and as many that were in use before.
    """

    def __init__(self, tokenizer_file: str, most: int = 100_000_000):
        from tokenizers import Tokenizer
        super().__init__()
        self.tokenizer, self.most, self.size, self.before = Tokenizer.from_file(tokenizer_file), most, 0, {}
        alone, spaced, upper = (self.tokenizer.encode(text, add_special_tokens=False).ids for text in ("a", " a", "A"))
        self.words = (WITHOUT_SPACE if alone == spaced else WITH_SPACE).findall
        self.caseless = alone == upper

    def __missing__(self, word: str) -> bytes:
        if self.size >= self.most:
            self.before, self.size = dict(self), 0
            self.clear()
        ids = self.before.get(word)
        if ids is None:
            ids = array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
        self[word] = ids
        self.size += getsizeof(word) + getsizeof(ids) + ENTRY_BYTES
        return ids

    def encode(self, text: str | None) -> bytes:
        """The ids of one text; a null text has none."""
        text = text or ""
        if self.caseless and "<" not in text:  # special tokens keep their case
            text = text.encode().lower().decode()  # A-Z only
        return b"".join(map(self.__getitem__, self.words(text)))


@cache
def word_encoder(tokenizer_file: str) -> WordEncoder:
    """The process's encoder for a file, kept from task to task."""
    return WordEncoder(tokenizer_file)
