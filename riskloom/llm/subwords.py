"""Encoding with the files of the ``tokenizers`` library, one distinct word at a time.

Texts repeat their words, so a word's tokens are worked out once and kept in a
table of bounded size.  Words of plain letters go straight to the library's
merge model; all other words go through its whole pipeline.
"""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache

os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")

from tokenizers import Tokenizer

WORDS_KEPT = 400_000

# Byte-level models spell each byte as a printable character: visible Latin-1
# bytes as themselves, the others as U+0100 onwards in byte order.
_VISIBLE = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
_HIDDEN = [b for b in range(256) if b not in set(_VISIBLE)]
_SPELLED = {b: 256 + i for i, b in enumerate(_HIDDEN)}

_LETTERS = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+")


def spelled(text: str) -> str:
    """``text`` as byte-level models spell its UTF-8 bytes."""
    return text if text.isascii() and text.isalpha() else text.encode().decode("latin-1").translate(_SPELLED)


@lru_cache(maxsize=4)
def load(path: str) -> Tokenizer:
    """The tokenizer in ``path``, without truncation or padding; once per process."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class WordIds(dict):
    """Token ids (little-endian unsigned 32-bit) of words without white space,
    for a lower-casing model that drops white space and never joins words."""

    def __init__(self, path: str):
        self.tokenizer = load(path)
        self.model = self.tokenizer.model

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode()
        if _LETTERS.fullmatch(text):
            ids = array("I", [t.id for t in self.model.tokenize(spelled(text.lower()))]).tobytes()
        elif text[-1] in ".," and _LETTERS.fullmatch(text, 0, len(text) - 1):
            ids = self[word[:-1]] + self[word[-1:]]
        else:
            ids = array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        if len(self) >= WORDS_KEPT:
            self.clear()
        self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, text.encode().split()))


@lru_cache(maxsize=4)
def word_ids(path: str) -> WordIds:
    return WordIds(path)
