"""Profiling: completeness, cardinality, value counts, invariants,
histograms, densities and approximate summaries.

Each profile is one global aggregate (partial per partition, merged once),
reshaped into one row per column; only that small per-column result is
ever reshaped on the driver side of the plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.safe import ratio
from .ranking import global_rank
from .rowwise import row_present_count


def _stack(row_df: DataFrame, items: list[tuple[str, list]], names: list[str]) -> DataFrame:
    """One row per item from a one-row frame: (name, *expressions)."""
    structs = [F.struct(F.lit(n).alias("column_name"), *[e.alias(f) for e, f in zip(exprs, names)])
               for n, exprs in items]
    return row_df.select(F.explode(F.array(*structs)).alias("_s")).select("_s.*")


def null_profile(df: DataFrame) -> DataFrame:
    """column_name, position (1-based), n_present, n_rows, completeness."""
    agg = df.agg(F.count(F.lit(1)).alias("_n"), *[F.count(F.col(c)).alias(f"_p{i}") for i, c in enumerate(df.columns)])
    items = [(c, [F.lit(i + 1).cast("int"), F.col(f"_p{i}"), F.col("_n")]) for i, c in enumerate(df.columns)]
    out = _stack(agg, items, ["position", "n_present", "n_rows"])
    return out.select("column_name", "position", "n_present", "n_rows",
                      ratio("n_present", "n_rows").alias("completeness"))


def nullity_filter(df: DataFrame, cutoffs: list[float]) -> DataFrame:
    """(p, column_name, position) for columns at least p complete."""
    prof = null_profile(df)
    grid = prof.select("*", F.explode(F.array(*[F.lit(float(p)) for p in cutoffs])).alias("p"))
    return grid.where(F.col("completeness") >= F.col("p")).select("p", "column_name", "position")


def nullity_sort(df: DataFrame, key: str) -> DataFrame:
    """key, n_present (non-null cells of the row) and rank: most complete
    first, ties by key ascending, from 1."""
    counted = df.select(key, row_present_count(df.columns).cast("int").alias("n_present"))
    ranked = global_rank(counted, [F.col("n_present").desc(), F.col(key).asc()])
    return ranked.select(key, "n_present", (F.col("_rank") + 1).alias("rank"))


def distinct_counts(df: DataFrame, cols: list[str]) -> DataFrame:
    """column_name, n_distinct (non-null), n_null, n_rows for each column."""
    agg = df.agg(F.count(F.lit(1)).alias("_n"),
                 *[F.count_distinct(F.col(c)).alias(f"_d{i}") for i, c in enumerate(cols)],
                 *[F.count(F.col(c)).alias(f"_p{i}") for i, c in enumerate(cols)])
    items = [(c, [F.col(f"_d{i}"), F.col("_n") - F.col(f"_p{i}"), F.col("_n")]) for i, c in enumerate(cols)]
    return _stack(agg, items, ["n_distinct", "n_null", "n_rows"])


def cardinality_split(df: DataFrame, cols: list[str], limit: int = 20) -> DataFrame:
    """Discrete when fewer than ``limit`` distinct non-null values."""
    d = distinct_counts(df, cols)
    return d.select("column_name", "n_distinct",
                    F.when(F.col("n_distinct") < limit, "discrete").otherwise("continuous").alias("kind"))


def invariant_columns(df: DataFrame, cols: list[str]) -> DataFrame:
    """Columns with a single value and no null (n_distinct 1), or all null (0)."""
    d = distinct_counts(df, cols)
    keep = ((F.col("n_distinct") == 1) & (F.col("n_null") == 0)) | (F.col("n_distinct") == 0)
    return d.where(keep).select("column_name", F.col("n_distinct").cast("int").alias("n_distinct"))


def value_counts(df: DataFrame, cols: list[str]) -> DataFrame:
    """column_name, value, n_rows, share (of all rows, nulls included) and
    null_rows of the column, for every distinct non-null value."""
    structs = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols]
    cells = df.select(F.explode(F.array(*structs)).alias("_s")).select("_s.*")
    counts = cells.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n_rows"))
    total = counts.groupBy("column_name").agg(F.sum("n_rows").alias("_total"),
                                              F.sum(F.when(F.col("value").isNull(), F.col("n_rows"))).alias("_nulls"))
    out = counts.where(F.col("value").isNotNull()).join(total, "column_name")
    return out.select("column_name", "value", "n_rows", (F.col("n_rows") / F.col("_total")).alias("share"),
                      F.coalesce(F.col("_nulls"), F.lit(0)).cast("long").alias("null_rows"))


def equal_width_histogram(values: DataFrame, group: str, value: str, bins: int, caps: dict) -> DataFrame:
    """Per group: ``bins`` equal-width bins over [min, min(max, cap)], the last
    closed; values above the cap are not counted; empty bins included."""
    rng = values.groupBy(group).agg(F.min(value).alias("_lo"), F.max(value).alias("_mx"))
    cap = F.lit(None).cast("double")
    for g, c in caps.items():
        cap = F.when(F.col(group) == g, F.lit(float(c))).otherwise(cap)
    rng = rng.withColumn("_hi", F.least(F.col("_mx"), F.coalesce(cap, F.col("_mx"))))
    width = (F.col("_hi") - F.col("_lo")) / bins
    binned = values.join(rng, group).where(F.col(value) <= F.col("_hi")).select(
        group, F.when(F.col("_hi") == F.col("_lo"), F.lit(1)).otherwise(
            F.least(F.floor((F.col(value) - F.col("_lo")) / width) + 1, F.lit(bins))).cast("int").alias("bin"))
    counts = binned.groupBy(group, "bin").agg(F.count(F.lit(1)).alias("n_features"))
    grid = rng.select(group, "_lo", "_hi", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    out = grid.join(counts, [group, "bin"], "left")
    w = (F.col("_hi") - F.col("_lo")) / bins
    return out.select(group, "bin", (F.col("_lo") + (F.col("bin") - 1) * w).alias("bin_low"),
                      (F.col("_lo") + F.col("bin") * w).alias("bin_high"),
                      F.coalesce(F.col("n_features"), F.lit(0)).cast("long").alias("n_features"))


def class_density(df: DataFrame, cols: list[str], label: str, grid_points: int = 101) -> DataFrame:
    """Gaussian kernel density of each column per label value on the grid
    0, 1/(grid_points-1), ..., 1, with Silverman-style bandwidth s·n^(-1/5)."""
    cells = df.select(label, F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v")) for c in cols])).alias("_s")
    ).select(label, "_s.column_name", "_s.v")
    stats = cells.groupBy("column_name", label).agg(F.count("v").alias("_n"), F.stddev_samp("v").alias("_s"))
    stats = stats.withColumn("_h", F.col("_s") * F.pow(F.col("_n").cast("double"), F.lit(-0.2)))
    present = cells.where(F.col("v").isNotNull()).groupBy("column_name", label, "v").agg(
        F.count(F.lit(1)).alias("_m"))
    step = 1.0 / (grid_points - 1)
    grid = F.explode(F.sequence(F.lit(0), F.lit(grid_points - 1))).alias("_i")
    kern = (present.join(stats, ["column_name", label]).where((F.col("_n") >= 2) & (F.col("_s") > 0))
            .select("column_name", label, "v", "_m", "_h", "_n", grid))
    z = (F.round(F.col("_i") * F.lit(step), 2) - F.col("v")) / F.col("_h")
    phi = F.exp(-0.5 * z * z) / F.lit((2 * 3.141592653589793) ** 0.5)
    sums = kern.groupBy("column_name", label, "_i").agg(
        (F.sum(F.col("_m") * phi) / (F.first("_n") * F.first("_h"))).alias("density"))
    axis = stats.select("column_name", label, grid)
    out = axis.join(sums, ["column_name", label, "_i"], "left")
    return out.select("column_name", F.col(label), F.round(F.col("_i") * F.lit(step), 2).alias("x"), "density")
