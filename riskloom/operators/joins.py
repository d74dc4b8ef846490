"""Joins: attaching per-key blocks, bounded broadcasts, denormalising, overlays."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from ..session import stored

# Largest number of rows a side may have to be broadcast on purpose.
BROADCAST_ROW_LIMIT = 2_000_000


def bounded_broadcast(small: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Materialise a side that is expected to be small, check its size, and
    hint a broadcast only when it is within ``max_rows``.

    The side is checkpointed to the shared checkpoint folder first, so the
    count and the later join read the same stored rows and a lost executor
    does not recompute its lineage.
    """
    kept = small.transform(stored)
    if kept.count() <= max_rows:
        return F.broadcast(kept)
    return kept


def assemble(spine: DataFrame, blocks: list[DataFrame], key: str | list[str]) -> DataFrame:
    """Left-join one-row-per-key blocks onto the spine; the row count is kept.

    Each side travels through the joins as one struct column, so a join copies a few
    values per row and not hundreds; the columns are unpacked once, at the end."""
    keys = [key] if isinstance(key, str) else list(key)
    fields = [[c for c in side.columns if c not in keys] for side in (spine, *blocks)]
    sides = [side.select(*keys, *([F.struct(*names).alias(f"_side{i}")] if names else []))
             for i, (side, names) in enumerate(zip((spine, *blocks), fields, strict=True))]
    joined = reduce(lambda acc, side: acc.join(side, on=keys, how="left"), sides)
    return joined.select(*keys, *[F.col(f"_side{i}").getField(c).alias(c) for i, names in enumerate(fields) for c in names])


def attach(df: DataFrame, sides: list[tuple[DataFrame, list[str]]]) -> DataFrame:
    """Left-join small tables, each by keys of its own, which come first as after any join by name.

    As in :func:`assemble`, all columns but the keys travel through the joins as structs."""
    keys = list(dict.fromkeys(k for _, own in sides for k in own))
    rest = [c for c in df.columns if c not in keys]
    out = df.select(*keys, *([F.struct(*rest).alias("_row")] if rest else []))
    places = {c: F.col(c) if c in keys else F.col("_row").getField(c) for c in df.columns}
    order = list(df.columns)
    for i, (side, own) in enumerate(sides):
        new = [c for c in side.columns if c not in own]
        out = out.join(side.select(*own, F.struct(*new).alias(f"_side{i}")), own, "left")
        places |= {c: F.col(f"_side{i}").getField(c) for c in new}
        order = [*own, *[c for c in order if c not in own], *new]
    return out.select(*[places[c].alias(c) for c in order])


def prefix_columns(df: DataFrame, prefix: str, keep: list[str]) -> DataFrame:
    """Rename every column but ``keep`` to ``prefix + name``."""
    return df.select([F.col(c) if c in keep else F.col(c).alias(prefix + c) for c in df.columns])


def denormalize(spine: DataFrame, child: DataFrame, key: str, prefix: str) -> DataFrame:
    """One row per (spine row, matching child row); spine rows without a child
    keep one row with null child columns.  Child columns are prefixed, and the
    key comes from the spine."""
    renamed = prefix_columns(child, prefix, keep=[])
    joined = spine.join(renamed, spine[key] == renamed[prefix + key], "left")
    return joined


def overlay_columns(base: DataFrame, patch: DataFrame, key: str) -> DataFrame:
    """Replace the ``base`` columns that ``patch`` also has by the patch's
    values (matched on ``key``), keeping the base's column order."""
    shared = {c for c in patch.columns if c != key and c in base.columns}
    b, p = base.alias("b"), patch.alias("p")
    cols = [F.col(f"p.{c}").alias(c) if c in shared else F.col(f"b.{c}").alias(c) for c in base.columns]
    return b.join(p, on=key, how="left").select(cols)


def join_on_keys(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Equi-join where a null key matches a null key (for grouping keys that
    may be null, such as a pooled 'all folds' row); the keys appear once."""
    if not keys:
        return left.crossJoin(right) if how == "inner" else left.join(right, how=how)
    r = right.select(*[F.col(k).alias(f"_rk_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"_rk_{k}"])
        cond = c if cond is None else cond & c
    return left.join(r, cond, how).drop(*[f"_rk_{k}" for k in keys])
