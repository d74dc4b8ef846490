"""Categorical encoders, each split into a fit (a small vocabulary table)
and a transform (a join or a projection).

Vocabularies are built with a distributed ``groupBy``; only the vocabulary
(one row per distinct value) is ever small enough to be broadcast, and its
size is checked first.  Codes that follow "first appearance" use an explicit
order column, so they do not depend on file or partition order.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import stored
from ..sources.fitted import Part, fresh
from .joins import attach, bounded_broadcast

VOCABULARY_LIMIT = 10_000


def long_values(df: DataFrame, cols: list[str], order: str | None = None) -> DataFrame:
    """(column_name, value[, _order]) rows for every cell of the string columns."""
    extra = [F.col(order).alias("_order")] if order else []
    structs = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols]
    return df.select(*extra, F.explode(F.array(*structs)).alias("_s")).select(
        "_s.column_name", "_s.value", *(["_order"] if order else []))


def fit_first_appearance(df: DataFrame, cols: list[str], order: str, start: int = 0) -> DataFrame:
    """Vocabulary (column_name, value, code): each distinct non-null value of
    each column, coded ``start, start+1, ...`` by the smallest ``order`` value
    holding it."""
    firsts = (long_values(df, cols, order).where(F.col("value").isNotNull())
              .groupBy("column_name", "value").agg(F.min("_order").alias("_first")))
    w = Window.partitionBy("column_name").orderBy("_first", "value")
    return firsts.select("column_name", "value",
                         (F.row_number().over(w) - 1 + start).cast("int").alias("code"))


def apply_codes(df: DataFrame, vocab: DataFrame, cols: list[str], null_code: int,
                unseen_code: int | None = None) -> DataFrame:
    """Replace each listed column by its code from the vocabulary."""
    small = bounded_broadcast(vocab, VOCABULARY_LIMIT * max(1, len(cols)))
    out = attach(df, [(small.where(F.col("column_name") == c).select(F.col("value").alias(c), F.col("code").alias(f"_c_{c}")), [c]) for c in cols])
    fallback = F.lit(unseen_code) if unseen_code is not None else F.lit(None)
    return out.select(*[
        (F.when(F.col(c).isNull(), F.lit(null_code)).otherwise(F.coalesce(F.col(f"_c_{c}"), fallback))
         .cast("int").alias(c)) if c in cols else F.col(c)
        for c in df.columns])


def factorize(df: DataFrame, cols: list[str], order: str, part: Part = fresh) -> DataFrame:
    """Codes 0, 1, ... by first appearance under ``order`` (fitted part ``factors``); null is -1."""
    return apply_codes(df, part("factors", lambda: fit_first_appearance(df, cols, order, start=0)), cols, null_code=-1)


def safe_name(name: str) -> str:
    """A column-name-safe form: runs of other characters become one '_'."""
    return re.sub(r"[^0-9A-Za-z_]+", "_", name).strip("_") or "blank"


def one_hot_names(col: str, values: list[str], null_indicator: bool) -> list[tuple[str | None, str]]:
    """(value, output name) pairs; names are sanitised and kept unique
    ignoring case."""
    seen, out = set(), []
    for v in values + ([None] if null_indicator else []):
        base = f"{col}_{safe_name(v) if v is not None else 'nan'}"
        name, i = base, 1
        while name.lower() in seen:
            i += 1
            name = f"{base}_{i}"
        seen.add(name.lower())
        out.append((v, name))
    return out


def fit_one_hot(df: DataFrame, cols: list[str], limit: int = VOCABULARY_LIMIT, part: Part = fresh,
                part_name: str = "one_hot") -> dict[str, list[str]]:
    """Distinct values per column (sorted), from one distributed pass; the fitted part
    ``part_name``.  A column with more than ``limit`` values would give as many columns and is refused."""
    vals = part(part_name, lambda: long_values(df, cols).where(F.col("value").isNotNull()).distinct()).transform(stored)
    wide = [r["column_name"] for r in vals.groupBy("column_name").count().where(F.col("count") > limit).collect()]
    if wide:
        raise ValueError(f"more than {limit} values to one-hot encode in {sorted(wide)}")
    vocab: dict[str, list[str]] = {c: [] for c in cols}
    for r in vals.collect():
        vocab[r["column_name"]].append(r["value"])
    return {c: sorted(v) for c, v in vocab.items()}


def one_hot(df: DataFrame, vocab: dict[str, list[str]], null_indicator: bool = False,
            keep_original: bool = False) -> tuple[DataFrame, list[str]]:
    """Replace each vocabulary column by 0/1 indicators ``<col>_<value>``
    (and ``<col>_nan`` when asked, even if no value is null); returns the
    frame and the new column names."""
    new_cols: list[Column] = []
    names: list[str] = []
    for c, values in vocab.items():
        for v, name in one_hot_names(c, values, null_indicator):
            cond = F.col(c).isNull() if v is None else F.col(c).eqNullSafe(F.lit(v))
            new_cols.append(cond.cast("int").alias(name))
            names.append(name)
    keep = [F.col(c) for c in df.columns if keep_original or c not in vocab]
    return df.select(*keep, *new_cols), names


def hybrid_encode(df: DataFrame, cols: list[str], order: str) -> tuple[DataFrame, list[str]]:
    """Columns with at most two values get 0/1 codes (``<col>_01encoded``, by
    first appearance); the others get one-hot indicators.  Originals stay."""
    vocab = fit_one_hot(df, cols)
    binary = [c for c in cols if len(vocab[c]) <= 2]
    many = {c: vocab[c] for c in cols if len(vocab[c]) > 2}
    out = df
    names = []
    if binary:
        codes = fit_first_appearance(df, binary, order)
        coded = apply_codes(df.select(order, *binary), codes, binary, null_code=-1)
        coded = coded.select(order, *[F.col(c).alias(f"{c}_01encoded") for c in binary])
        out = out.join(coded, on=order, how="left")
        names += [f"{c}_01encoded" for c in binary]
    out, hot = one_hot(out, many, keep_original=True)
    return out, names + hot


def map_values(col: str, mapping: dict[str, float]) -> Column:
    """A hand-written category-to-number map; other values give null."""
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(float(v))]
    return F.try_element_at(F.create_map(*pairs), F.col(col))
