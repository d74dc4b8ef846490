"""Aggregations: recipe statistics, segments, shares, two-level roll-ups and
the wide-to-long reshaping of feature blocks.

Every function builds a single ``groupBy(...).agg(...)`` so Spark runs one
partial (map-side) and one final aggregate per call, whatever the number of
statistics; a skewed key is split by the partial aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.stats import nonempty, slice_size, stat


def recipe_columns(recipe: dict[str, list[str]], name: str = "{col}_{stat}",
                   cond: Column | None = None, segment_nulls: bool = False) -> list[Column]:
    """Aggregate expressions for ``{column: [statistics]}``, named by ``name``.

    With ``segment_nulls`` every statistic of an empty slice is null, sums
    included."""
    out = []
    for col, stats in recipe.items():
        for s in stats:
            expr = stat(s, col, cond)
            if segment_nulls:
                expr = nonempty(expr, cond)
            out.append(expr.cast("double").alias(name.format(col=col, stat=s, STAT=s.upper())))
    return out


def recipe_agg(df: DataFrame, keys: list[str], recipe: dict[str, list[str]],
               name: str = "{col}_{stat}") -> DataFrame:
    """Statistics per key with flat names."""
    return df.groupBy(*keys).agg(*recipe_columns(recipe, name))


def segment_columns(segments: dict[str, Column], recipe: dict[str, list[str]],
                    name: str = "{segment}_{col}_{stat}") -> list[Column]:
    """The recipe repeated for each named row condition, in one pass."""
    out = []
    for seg, cond in segments.items():
        for col, stats in recipe.items():
            for s in stats:
                alias = name.format(segment=seg, col=col, stat=s, STAT=s.upper())
                out.append(nonempty(stat(s, col, cond), cond).cast("double").alias(alias))
    return out


def share_columns(col: str, values: list[str], name: str = "{col}_{value}_MEAN",
                  include_null: bool = False) -> list[Column]:
    """Share of the group's rows whose ``col`` equals each value exactly."""
    out = [F.avg(F.col(col).eqNullSafe(F.lit(v)).cast("double")).alias(name.format(col=col, value=v))
           for v in values]
    if include_null:
        out.append(F.avg(F.col(col).isNull().cast("double")).alias(name.format(col=col, value="nan")))
    return out


def to_long(df: DataFrame, keys: list[str], features: list[str] | None = None,
            name_col: str = "feature", value_col: str = "value") -> DataFrame:
    """Wide feature block to long rows (key..., feature, value); every pair is
    kept, null values included."""
    features = features or [c for c in df.columns if c not in keys]
    wide = df.select(*keys, *[F.col(f).cast("double").alias(f) for f in features])
    return wide.unpivot(keys, features, name_col, value_col)


__all__ = ["recipe_columns", "recipe_agg", "segment_columns", "share_columns", 
           "to_long", "slice_size"]
