"""SentencePiece encoding and decoding.

An Aho-Corasick automaton over the vocabulary reports every piece that ends at
each character, longest first, by its output links; one pass over the text
relaxes the best path to each position with them.

The path's score is the sum of its pieces' scores in a unigram model.  In a BPE
model the scores order merges, and the path that merging yields is the one in
which merging any two neighbours' text gives these two pieces again; so a piece
extends a path only if its junction passes that test.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import cached_property, lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType

from .tables import texts_of

SPACE = "▁"
# Bounds of what each Python worker remembers and of what it hands back at once.
WORDS_KEPT, JUNCTIONS_KEPT = 250_000, 300_000
ROWS_AT_ONCE = 500
# Words with the spaces before them, and spaces at the end.
_WORDS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
# The same, but marks and digits stand apart from Latin letters.
_LATIN = "A-Za-zÀ-ÖØ-öø-ɏ"
_PARTS = re.compile(f"{SPACE}*[{_LATIN}]+|{SPACE}*[^{SPACE}{_LATIN}]+|{SPACE}+")
_MIXED = re.compile(f"[{_LATIN}][^{_LATIN}]|[^{SPACE}{_LATIN}][{_LATIN}]")


class Pieces:
    """A vocabulary with scores, its automaton, and its byte pieces."""

    def __init__(self, pieces: list[str], scores: list[float], special: set[int], bytes_at: dict[int, int], merging: bool):
        self.pieces, self.scores, self.merging = pieces, scores, merging
        self.ids = {p: i for i, p in enumerate(pieces) if i not in special}
        self.bytes_at = bytes_at
        self.plain = [b"" if i in special else p.replace(SPACE, " ").encode() for i, p in enumerate(pieces)]
        for byte, i in bytes_at.items():
            self.plain[i] = bytes([byte])
        self.single = {p for p in self.ids if len(p) == 1}
        self.words: dict[str, bytes] = {}
        self.junctions: dict[int, bool] = {}
        # a text always parts where no piece could join its characters
        self.parts = _WORDS if any(map(_MIXED.search, self.ids)) else _PARTS
        self.lengths = list(map(len, pieces))
        self.built: dict[str, tuple[str, str]] = {}
        self.edges: dict[tuple[str, int], list[tuple[str, float]]] = {}

    @cached_property
    def automaton(self) -> ahocorasick.Automaton:
        """Reports ``(length, id)`` of the pieces that end at each character."""
        automaton = ahocorasick.Automaton()
        for piece, i in self.ids.items():
            if not self.merging or self.merged(piece) == [piece]:
                automaton.add_word(piece, (len(piece), i))
        automaton.make_automaton()
        return automaton

    def merged(self, text: str) -> list[str]:
        """``text`` after merging the best-scored neighbours, leftmost first, until none fit."""
        parts = list(text)
        while len(parts) > 1:
            joined = [self.ids.get(a + b) for a, b in zip(parts, parts[1:], strict=False)]
            best = max((self.scores[i], -at) for at, i in enumerate(joined) if i is not None) if any(i is not None for i in joined) else None
            if best is None:
                break
            at = -best[1]
            if len(parts) == 2:
                self.built[text] = parts[0], parts[1]
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def edge(self, piece: str, side: int) -> list[tuple[str, float]]:
        """What stands at one end of ``piece`` while it is merged: each part with
        the score of the merge that ends it, from the single character on."""
        key = piece, side
        if key not in self.edges:
            out, ended = [], -np.inf
            while piece in self.built:
                out.append((piece, ended))
                ended, piece = self.scores[self.ids[piece]], self.built[piece][side]
            self.edges[key] = [(piece, ended), *reversed(out)]
        return self.edges[key]

    def stay_apart(self, left: str, right: str) -> bool:
        """Whether merging ``left + right`` gives these two pieces: no merge across
        the junction comes before the merges that build them."""
        a, b, i, j = self.edge(left, 1), self.edge(right, 0), 0, 0
        while True:
            (x, x_ends), (y, y_ends) = a[i], b[j]
            across = self.ids.get(x + y)
            # of equal merges the leftmost comes first
            if across is not None and self.scores[across] > x_ends and self.scores[across] >= y_ends:
                return False
            if i + 1 == len(a) and j + 1 == len(b):
                return True
            if x_ends >= y_ends:
                i += 1
            else:
                j += 1

    def fits(self, left: int, right: int) -> bool:
        """Whether merging leaves these two pieces side by side."""
        pair = left << 32 | right
        if pair not in self.junctions:
            if len(self.junctions) >= JUNCTIONS_KEPT:
                self.junctions.clear()
            self.junctions[pair] = self.stay_apart(self.pieces[left], self.pieces[right])
        return self.junctions[pair]

    def best_path(self, text: str) -> list[int]:
        """Piece ids of ``text``, whose characters all have pieces."""
        n = len(text)
        if n == 0:
            return []
        last = self._merging_path(text) if self.merging else self._scored_path(text)
        out = []
        while n:
            piece = last[n]
            out.append(piece)
            n -= self.lengths[piece]
        out.reverse()
        return out

    def _scored_path(self, text: str) -> list[int]:
        """The last piece of the highest sum of scores up to each position."""
        score, last = [0.0] + [-np.inf] * len(text), [-1] * (len(text) + 1)
        for end, (length, piece) in self.automaton.iter(text):
            total = score[end + 1 - length] + self.scores[piece]
            if total > score[end + 1]:
                score[end + 1], last[end + 1] = total, piece
        return last

    def _merging_path(self, text: str) -> list[int]:
        """The last piece that merging yields up to each position, or -1."""
        known, last, done = self.junctions.get, [-1] * (len(text) + 1), -1
        for end, (length, piece) in self.automaton.iter(text):
            if end == done:
                continue
            before = last[end + 1 - length]
            if before < 0:
                if length <= end:
                    continue
            else:
                fit = known(before << 32 | piece)
                if fit is None:
                    fit = self.fits(before, piece)
                if not fit:
                    continue
            last[end + 1], done = piece, end
        return last

    def encode_word(self, word: str) -> list[int]:
        """Characters without a piece become their UTF-8 bytes' pieces."""
        if self.single.issuperset(word):
            return self.best_path(word)
        out, known = [], ""
        for c in word:
            if c in self.single:
                known += c
                continue
            out += self.best_path(known) + [self.bytes_at[b] for b in c.encode()]
            known = ""
        return out + self.best_path(known)

    def _kept(self, word: str) -> bytes:
        ids = self.words.get(word)
        if ids is None:
            if len(self.words) >= WORDS_KEPT:
                self.words.clear()
            ids = self.words[word] = array("i", self.encode_word(word)).tobytes()
        return ids

    def encode(self, text: str) -> bytes:
        """Ids (32-bit) of a whole text.  No piece holds a space after another character, so words part there."""
        marked = SPACE + text.replace(" ", SPACE) if text else ""
        return b"".join(map(self._kept, self.parts.findall(marked)))

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids``: control pieces vanish, and so does the first space."""
        return b"".join(map(self.plain.__getitem__, ids)).removeprefix(b" ").decode("utf-8", "replace")


@lru_cache(maxsize=2)
def load_pieces(path: str, merging: bool = True) -> Pieces:
    """The vocabulary of a SentencePiece model with byte pieces; once per process.
    ``merging`` tells a BPE model from a unigram one."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    every = range(model.get_piece_size())
    pieces = [model.id_to_piece(i) for i in every]
    bytes_at = {int(pieces[i][1:-1], 16): i for i in every if model.is_byte(i)}
    special = {i for i in every if model.is_control(i) or model.is_unknown(i) or model.is_unused(i) or model.is_byte(i)}
    return Pieces(pieces, [model.get_score(i) for i in every], special, bytes_at, merging)


def _slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in batches:
        for start in range(0, len(batch), ROWS_AT_ONCE):
            yield batch.slice(start, ROWS_AT_ONCE)


def encode_pieces(docs: DataFrame, model: str, merging: bool = True, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, ids)`` for each row of ``docs``: the whole text's piece ids, none for a null or empty text."""
    @F.arrow_udf(ArrayType(IntegerType()))
    def encode(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pieces = load_pieces(model, merging)
        for part in _slices(texts):
            ids, ends = bytearray(), [0]
            for text in part:
                ids += pieces.encode(text.as_py())
                ends.append(len(ids) // 4)
            flat = pa.Array.from_buffers(pa.int32(), ends[-1], [None, pa.py_buffer(ids)])
            yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), flat)

    return texts_of(docs, id_col, text_col).select("doc_id", encode("text").alias("ids"))


def decode_pieces(encoded: DataFrame, model: str, merging: bool = True) -> DataFrame:
    """``(doc_id, text)`` from ``(doc_id, ids)``.  Null ids give an empty text."""
    @F.arrow_udf(StringType())
    def decode(ids: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pieces = load_pieces(model, merging)
        for part in _slices(ids):
            yield pa.array([pieces.decode(row.values.to_numpy().tolist()) for row in part], pa.string())

    empty = F.array().cast("array<int>")
    return encoded.select("doc_id", decode(F.coalesce("ids", empty)).alias("text"))
