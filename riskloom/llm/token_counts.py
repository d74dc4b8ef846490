"""Token counts of a byte-level BPE vocabulary, mostly without merging.

A vocabulary string that encodes alone as one token always does so as a
pre-token.  Those strings are found once, before the job, and counted by
lookup; only the remaining pre-tokens are merged.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .subwords import WORDS_KEPT, load, spelled
from .tables import texts_of

# How byte-level BPE cuts a text before merging.
PRE_TOKENS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# Characters that every Unicode version classes alike; other words take the library's own path.
_SETTLED = regex.compile("[\n -~¡-ɏ]*")
# A space is a cut unless white space stands before it, and white space or the end after it.
_UNSURE = regex.compile(r"\s (?:\s|\Z)")
_SURE_CUT = regex.compile(r"(?<=\S)(?= )")


def whole_tokens(path: str) -> frozenset[str]:
    """The vocabulary strings that encode alone as one token."""
    tokenizer = load(path)
    strings = [tokenizer.decode([i], skip_special_tokens=False) for i in range(tokenizer.get_vocab_size())]
    added = {t.content for t in tokenizer.get_added_tokens_decoder().values()}
    found = tokenizer.encode_batch_fast(strings, add_special_tokens=False)
    return frozenset(s for s, e in zip(strings, found, strict=True) if len(e.ids) == 1 and s not in added)


class WordCounts(dict):
    """Token counts of words, each with the space before it."""

    def __init__(self, path: str, whole: frozenset[str]):
        self.tokenizer, self.whole = load(path), whole
        self.model = self.tokenizer.model
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]

    def __missing__(self, word: str) -> int:
        n = self.count_piece(" " + word)
        if len(self) >= WORDS_KEPT:
            self.clear()
        self[word] = n
        return n

    def count_piece(self, piece: str) -> int:
        if piece in self.whole:
            return 1
        if not _SETTLED.fullmatch(piece) or any(a in piece for a in self.added):
            return len(self.tokenizer.encode(piece, add_special_tokens=False).ids)
        return sum(1 if t in self.whole else len(self.model.tokenize(spelled(t))) for t in PRE_TOKENS.findall(piece))

    def count(self, text: str) -> int:
        if any(" " in a and a in text for a in self.added):
            return len(self.tokenizer.encode(text, add_special_tokens=False).ids)
        if _UNSURE.search(text):
            return sum(map(self.count_piece, _SURE_CUT.split(text)))
        first, *words = text.split(" ")
        return self.count_piece(first) + sum(map(self.__getitem__, words))


@lru_cache(maxsize=2)
def _counts(path: str, whole: frozenset[str]) -> WordCounts:
    return WordCounts(path, whole)


def count_tokens(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, n_bytes, n_tokens)`` for each row: UTF-8 bytes and tokens of the
    whole text.  A null or empty text has none of either.  A special token's
    string inside a text counts as that token, as the library does by default."""
    # at most one string for each vocabulary entry, whatever the corpus holds
    whole = docs.sparkSession.sparkContext.broadcast(whole_tokens(tokenizer))

    @F.pandas_udf("long")
    def n_tokens(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        words = _counts(tokenizer, whole.value)
        for batch in texts:
            yield batch.map(words.count)

    return texts_of(docs, id_col, text_col).select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"),
                                                   n_tokens("text").alias("n_tokens"))
