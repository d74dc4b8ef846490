"""Peer-group statistics: attach a group's statistic to each member, or the
member's difference from it.

All key sets are aggregated in one pass with ``GROUPING SETS``; the result
has one row per distinct key combination, so it is small.  Its size is
checked before it is broadcast, and every key set is then attached with a
map-side join, so the applicant table is never shuffled for peers.
Members whose key has a null never match a group (equality on null is false),
so their peer values are null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.stats import stat
from ..sources.fitted import Part, fresh
from .joins import attach, bounded_broadcast
from .quantiles import exact_quantiles

PeerSpec = tuple[list[str], list[tuple[str, str]]]


def peer_name(col: str, keys: list[str], s: str) -> str:
    return f"{col}_grouped_by_{'_and_'.join(keys)}_with_{s}"


def _gid(all_keys: list[str], keys: list[str]) -> int:
    n = len(all_keys)
    return sum((0 if k in keys else 1) << (n - 1 - j) for j, k in enumerate(all_keys))


def peer_stats(df: DataFrame, specs: list[PeerSpec], name=peer_name, part: Part = fresh, part_name: str = "peers") -> DataFrame:
    """``df`` plus one column per (key set, column, statistic) in ``specs``,
    named by ``name(col, keys, stat)``.  Medians are exact.  The groups' statistics are
    the fitted parts ``part_name`` and ``part_name_medians``."""
    all_keys = []
    for keys, _ in specs:
        for k in keys:
            if k not in all_keys:
                all_keys.append(k)
    pairs = sorted({(c, s) for _, items in specs for c, s in items if s != "median"})
    merged: dict[tuple[str, ...], list[tuple[str, str]]] = {}
    for keys, items in specs:
        bucket = merged.setdefault(tuple(keys), [])
        bucket += [it for it in items if it not in bucket]
    out = df
    if pairs:
        exprs = [stat("sum_or_null" if s == "sum" else s, c).cast("double").alias(f"_{c}__{s}") for c, s in pairs]
        sets = [list(k) for k, items in merged.items() if any(s != "median" for _, s in items)]
        table = bounded_broadcast(part(part_name, lambda: df.groupingSets(
            [[F.col(k) for k in keys] for keys in sets], *all_keys).agg(F.grouping_id().alias("_gid"), *exprs)))
        sides = []
        for keys_t, items in merged.items():
            keys = list(keys_t)
            wanted = [(c, s) for c, s in items if s != "median"]
            if not wanted:
                continue
            sides.append((table.where(F.col("_gid") == _gid(all_keys, keys)).select(
                *keys, *[F.col(f"_{c}__{s}").alias(name(c, keys, s)) for c, s in wanted]), keys))
        out = attach(out, sides)
    medians = [(list(keys), c) for keys, items in merged.items() for c, s in items if s == "median"]
    if medians:
        # all medians in one pass: a row for each (median, member)
        members = df.select(F.explode(F.array(*[
            F.struct(F.lit(i).alias("_i"), _key_text(keys).alias("_key"), F.col(c).cast("double").alias("_x"))
            for i, (keys, c) in enumerate(medians)])).alias("_m")).select("_m.*")
        table = bounded_broadcast(part(f"{part_name}_medians", lambda: exact_quantiles(members, ["_i", "_key"], "_x", [0.5], out="_median")))
        for i, (keys, c) in enumerate(medians):
            sub = table.where(F.col("_i") == i).select("_key", F.col("_median").alias(name(c, keys, "median")))
            out = out.withColumn("_key", _key_text(keys)).join(sub, "_key", "left").drop("_key")
    return out


def _key_text(keys: list[str]) -> Column:
    """The keys' values as one text; null if one of them is."""
    some = F.lit(True)
    for k in keys:
        some = some & F.col(k).isNotNull()
    return F.when(some, F.to_json(F.struct(*[F.col(k).cast("string") for k in keys])))


def peer_residuals(df: DataFrame, specs: list[PeerSpec], name=peer_name,
                   keep_stats: bool = False, part: Part = fresh) -> DataFrame:
    """Member minus peer statistic (``<name>_diff``) and its absolute value
    (``<name>_abs_diff``) for the min, mean, median and max statistics; other
    statistics are kept as plain peer values only when ``keep_stats``."""
    with_stats = peer_stats(df, specs, name, part)
    cols = [F.col(c) for c in df.columns]
    for keys, items in specs:
        for c, s in items:
            p = name(c, keys, s)
            if s in ("min", "mean", "median", "max"):
                diff = (F.col(c).cast("double") - F.col(p))
                cols += [diff.alias(p + "_diff"), F.abs(diff).alias(p + "_abs_diff")]
            if keep_stats:
                cols.append(F.col(p))
    return with_stats.select(*cols)
