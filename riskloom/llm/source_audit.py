"""How the sources of each language differ in the terms they use.

A language's kept terms are those in enough of its documents.  They are found by
iceberg prefix refinement: documents are counted for short byte prefixes of their
terms first, prefixes in too few documents are dropped with all the terms
behind them, and the others are extended level by level until whole terms remain.
A zero byte ends every term, so a prefix that holds one is a whole term.

Tasks know the surviving prefixes by a table of bits of fixed size.  A bit that
two prefixes share can let a rare one pass; the next exact count removes it.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .tables import written

FIRST_LEVEL, GROWTH = 8, 3  # bytes of the first prefixes, and how much longer each level's are
BITS = 1 << 25
HELD_KEYS, CACHED_BYTES = 800_000, 64
HELD_TERMS, HELD_SUMS = 1_000_000, 3_000_000
# Letters are A-Z, a-z and all characters beyond ASCII; only A-Z are lower-cased, the rest separates terms.
_LETTERS = bytes(b if b >= 0x80 or chr(b).isalpha() else 0x20 for b in range(256)).lower()


def _bit(lang: bytes, prefix: bytes) -> int:
    return zlib.crc32(prefix, zlib.crc32(lang + b"\0")) % BITS


def _bits_of(prefixes: DataFrame) -> bytes:
    """A table with the bit of each ``(lang, prefix)`` set; its size does not depend on their number."""
    bit = (F.crc32(F.concat(F.col("lang").cast("binary"), F.lit(b"\0"), "prefix")) % BITS).alias("bit")
    table = np.zeros(BITS // 32, np.uint32)
    words = prefixes.select(bit).selectExpr("bit div 32 AS word", "shiftleft(1L, CAST(bit % 32 AS int)) AS mask")
    for row in words.groupBy("word").agg(F.bit_or("mask").alias("mask")).collect():
        table[row["word"]] = row["mask"]
    return table.tobytes()


class _Keys(dict):
    """The number of the key that each term of a language counts for, -1 for none."""

    def __init__(self, lang: bytes, key_of: Callable[[bytes, bytes], bytes | None], numbers: dict[bytes, int]):
        self.lang, self.key_of, self.numbers = lang, key_of, numbers

    def __missing__(self, term: bytes) -> int:
        if len(self) > HELD_KEYS:
            self.clear()
        key = self.key_of(self.lang, term)
        number = -1 if key is None else self.numbers.setdefault(key, len(self.numbers))
        if len(term) <= CACHED_BYTES:
            self[term] = number
        return number


def _summed(keys: np.ndarray, *columns: np.ndarray) -> tuple[np.ndarray, ...]:
    """The distinct ``keys``, and each column's sum for them."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[first], *(np.add.reduceat(c[order], first) if len(first) else c for c in columns)


def _counted(key_of: Callable[[bytes, bytes], bytes | None], shortest: int = 0):
    """For each language and source, the documents that hold a key, and its occurrences.

    Keys are what ``key_of(lang, term)`` gives; inside a task they are numbers, and
    a number with its group or document in the upper half is one integer.  Terms of
    fewer than ``shortest`` bytes are passed over."""
    long_enough = re.compile(rb"(?<![^ ])[^ ]{%d,}" % shortest).findall if shortest else bytes.split

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups: dict[tuple[bytes, bytes], int] = {}
        numbers: dict[bytes, int] = {}
        known: dict[bytes, _Keys] = {}
        terms_of: list[np.ndarray] = []  # of documents not counted yet
        group_of: list[int] = []
        sums: list[tuple[np.ndarray, ...]] = []

        def count() -> None:
            documents = np.repeat(np.arange(len(terms_of)), [len(t) for t in terms_of])
            seen, n = np.unique(documents << 32 | np.concatenate(terms_of), return_counts=True)
            sums.append(_summed(np.array(group_of)[seen >> 32] << 32 | seen & 0xFFFFFFFF, np.ones_like(n), n))
            terms_of.clear()
            group_of.clear()

        def flushed() -> pa.RecordBatch:
            keys, documents, n = _summed(*map(np.concatenate, zip(*sums, strict=True)))
            langs, sources = (pa.array(names, pa.binary()).take(pa.array(keys >> 32)) for names in zip(*groups, strict=True))
            prefixes = pa.array(numbers, pa.binary()).take(pa.array(keys & 0xFFFFFFFF))
            for held in (sums, numbers, known):
                held.clear()
            return pa.RecordBatch.from_pydict({"lang": langs, "source": sources, "prefix": prefixes, "docs": documents, "n": n})

        waiting = 0
        for batch in batches:
            for text, *group in zip(batch.column("text"), *(batch.column(k).to_pylist() for k in ("lang", "source")), strict=True):
                terms = long_enough(text.as_py().translate(_LETTERS))
                if group[0] not in known:
                    known[group[0]] = _Keys(group[0], key_of, numbers)
                found = np.fromiter(map(known[group[0]].__getitem__, terms), np.int64, len(terms))
                terms_of.append(found[found >= 0])
                group_of.append(groups.setdefault(tuple(group), len(groups)))
                waiting += len(terms)
                if waiting > HELD_TERMS:
                    count()
                    waiting = 0
                    if sum(len(s[0]) for s in sums) > HELD_SUMS:
                        sums[:] = [_summed(*map(np.concatenate, zip(*sums, strict=True)))]
                        if len(sums[0][0]) > HELD_SUMS // 2:
                            yield flushed()
        if terms_of:
            count()
        if sums:
            yield flushed()
    return counted


def _extended(length: int, parents: bytes | None):
    """The first ``length`` bytes of terms that a surviving prefix of the last level leads to."""
    table = None if parents is None else np.frombuffer(parents, np.uint32)

    def key_of(lang: bytes, term: bytes) -> bytes | None:
        term += b"\0"
        if table is not None:
            bit = _bit(lang, term[:length // GROWTH])
            if not table[bit // 32] >> (bit % 32) & 1:
                return None
        return term[:length]
    return key_of


def kept_terms(docs: DataFrame, least: int = 30) -> DataFrame:
    """``(lang, item, own)``: each language's terms that at least ``least`` of its documents
    hold, with their occurrences in each source.  ``docs`` has binary columns
    ``lang``, ``source`` and ``text``."""
    length, parents, kept = FIRST_LEVEL, None, None
    whole = F.expr("endswith(prefix, X'00')")
    while True:
        found = docs.select("lang", "source", "text").mapInArrow(_counted(_extended(length, parents), length // GROWTH if parents else 0), "lang binary, source binary, prefix binary, docs long, n long")
        # tasks have summed their rows already, so one exchange serves both sums
        by_source = found.repartition("lang", "prefix").groupBy("lang", "prefix", "source").agg(F.sum("docs").alias("docs"), F.sum("n").alias("n"))
        alive = written(by_source.groupBy("lang", "prefix").agg(
            F.sum("docs").alias("docs"), F.collect_list(F.when(whole, F.struct(F.col("source").cast("string").alias("source"), "n"))).alias("own")).where(F.col("docs") >= least), "source_audit")
        terms = alive.where(whole).selectExpr("CAST(lang AS string) lang", "CAST(substr(prefix, 1, length(prefix) - 1) AS string) item", "own")
        kept = terms if kept is None else kept.union(terms)
        if alive.where(~whole).isEmpty():
            return kept
        length, parents = GROWTH * length, _bits_of(alive.where(~whole))


def _shares(n: np.ndarray, total: np.ndarray, terms: int) -> np.ndarray:
    """``1 + floor(10**9 * (n + 5) / (total + 5 * terms))``, exact: three digits at a time stay within 64 bits."""
    rest, whole, share = n + 5, total + 5 * terms, 0
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, whole)
        share = share * 1000 + digits
    return share + 1


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Terms that a source uses more than its language, and the differences between all
    sources of a language, summed over the terms of a task."""
    sums: dict[str, np.ndarray] = {}
    names: dict[str, pa.Array] = {}

    def rows(part: str, lang: str, source: pa.Array, item: pa.Array, value: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"lang": pa.repeat(lang, len(value)), "source": source, "part": pa.repeat(part, len(value)), "item": item, "value": value})

    for batch in batches:
        langs = batch.column("lang").to_numpy(zero_copy_only=False)
        for lang in set(langs):
            terms = batch.filter(pa.array(langs == lang))
            groups, own = terms.column("groups")[0].values, terms.column("own")
            sources, totals = groups.field("source"), groups.field("total").to_numpy()
            if lang not in names:
                names[lang], sums[lang] = sources, np.zeros((len(sources),) * 2, np.int64)
            n = np.zeros((len(terms), len(sources)), np.int64)
            cells = own.flatten()
            n[np.repeat(np.arange(len(terms)), pc.list_value_length(own).to_numpy()), pc.index_in(cells.field("source"), sources).to_numpy()] = cells.field("n").to_numpy()
            vocabulary = terms.column("terms")[0].as_py()
            shares = _shares(n, totals, vocabulary)
            for i in range(len(sources)):
                sums[lang][i] += np.abs(shares - shares[:, i:i + 1]).sum(axis=0)
            more = shares - _shares(n.sum(axis=1), totals.sum(), vocabulary)[:, None]
            at, by = np.nonzero((n > 0) & (more > 0))
            yield rows("term", lang, sources.take(pa.array(by)), terms.column("item").take(pa.array(at)), more[at, by])
    for lang, table in sums.items():
        for i, source in enumerate(names[lang]):
            yield rows("pair", lang, pa.repeat(source, len(table)), names[lang], table[i])


def source_divergence(docs: DataFrame, least: int = 30, best: int = 50, text_col: str = "text",
                      lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """``(lang, source, part, item, value, rank)`` for each source of each language.

    Part ``pair`` ranks the language's other sources by how far their terms' shares
    differ, summed over the kept terms (0 without any).  Part ``term`` ranks the ``best``
    kept terms that the source uses more than its language does.  Shares are whole
    billionths of all occurrences of kept terms, with five added to each count.
    Ties go to the item that comes first as UTF-8.

    Null texts, languages and sources count as empty.  A source without terms still
    takes part; an empty table gives no rows.
    """
    docs = docs.select(*[F.coalesce(F.col(c), F.lit("")).cast("binary").alias(name)
                         for name, c in (("lang", lang_col), ("source", source_col), ("text", text_col))])
    kept = kept_terms(docs, least)
    totals = kept.select("lang", F.inline("own")).groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = written(docs.select(F.col("lang").cast("string"), F.col("source").cast("string")).distinct()
                     .join(totals, ["lang", "source"], "left").fillna(0, ["total"]), "source_audit")
    by_lang = groups.groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("source", "total"))).alias("groups")).join(
        kept.groupBy("lang").agg(F.count(F.lit(1)).alias("terms")), "lang")
    found = written(kept.join(by_lang, "lang").mapInArrow(_compared, "lang string, source string, part string, item string, value long"), "source_audit")

    pairs = groups.select("lang", "source").join(groups.select("lang", F.col("source").alias("item")), "lang").where("source != item").join(
        found.where("part = 'pair'").groupBy("lang", "source", "item").agg(F.sum("value").alias("value")), ["lang", "source", "item"], "left").select(
        "lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", rank).union(found.where("part = 'term'").withColumn("rank", rank).where(F.col("rank") <= best))
