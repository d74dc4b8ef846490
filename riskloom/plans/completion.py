"""Completed applicant tables: gaps filled from related columns, and several random completions."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.hashing import uniform
from ..operators.clean import numeric_columns
from ..operators.completion import Regressions, alike_columns, fit_joint_normal, fit_regressions, summed
from ..sources.tables import applications
from .application import feature_store

LABELS = ("SK_ID_CURR", "TARGET")


def with_cells(df: DataFrame, cols: list[str], fill: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> DataFrame:
    """Key, label and ``cols`` with their cells replaced by ``fill(cells, keys)``."""
    def filled(batches):
        for rows in batches:
            cells = fill(rows[cols].to_numpy("float64", na_value=np.nan), rows["SK_ID_CURR"].to_numpy())
            yield pd.concat([rows[list(LABELS)].reset_index(drop=True), pd.DataFrame(cells, columns=cols)], axis=1)

    return df.select("SK_ID_CURR", F.col("TARGET").cast("double"), *[F.col(c).cast("double") for c in cols]).mapInPandas(
        filled, ", ".join(["SK_ID_CURR long", "TARGET double", *[f"`{c}` double" for c in cols]]))


def hidden_cell_error(df: DataFrame, cols: list[str], clusters: int, share: float = 0.1, seed: int = 5) -> DataFrame:
    """``(feature, n_hidden, error, mean_error)``: a random ``share`` of the present cells is hidden, filled from
    what is left, and compared with the truth; ``mean_error`` is that of filling with the column's mean."""
    visible = df.select("SK_ID_CURR", *[F.when(uniform(seed, F.lit(c), "SK_ID_CURR") >= share, F.col(c)).alias(c) for c in cols])
    fits = fit_regressions(visible, cols, alike_columns(visible, cols, clusters))
    means = np.array(visible.agg(*[F.avg(c) for c in cols]).first(), "float64")
    both = df.select(*cols, *[F.when(uniform(seed, F.lit(c), "SK_ID_CURR") >= share, F.col(c)).alias(f"{c} seen") for c in cols])

    def errors(x: np.ndarray) -> np.ndarray:
        truth, seen = np.hsplit(x, 2)
        hidden = ~np.isnan(truth) & np.isnan(seen)
        return np.concatenate([hidden.sum(axis=0), *(np.where(hidden, (guess - truth) ** 2, 0).sum(axis=0) for guess in (fits.filled(seen), means))])

    found = summed(both, both.columns, errors)
    n, own, mean = found.reshape(3, -1) if len(found) else np.zeros((3, len(cols)))
    rows = [(c, int(n[i]), *(float(e[i] / n[i]) if n[i] and np.isfinite(e[i]) else None for e in (own, mean))) for i, c in enumerate(cols)]
    return df.sparkSession.createDataFrame(rows, "feature string, n_hidden long, error double, mean_error double")


def cluster_filled(df: DataFrame, cols: list[str], clusters: int = 4) -> tuple[np.ndarray, Regressions]:
    """The columns' clusters and the regressions that fill them."""
    labels = alike_columns(df, cols, clusters)
    return labels, fit_regressions(df, cols, labels)


def clustered_imputation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every numeric cell of the applicants, gaps filled from related columns of the same cluster.

    The filled matrix, with its labels, is stored as ``clustered_imputation``, and the error on
    hidden cells beside that of mean filling as ``clustered_imputation_error``.
    """
    apps = applications(spark, source_dir)
    cols = numeric_columns(apps, exclude=LABELS)
    labels, fits = cluster_filled(apps, cols)
    store = feature_store(spark)
    store.save("clustered_imputation", with_cells(apps, cols, lambda x, _: fits.filled(x)))
    store.save("clustered_imputation_error", hidden_cell_error(apps, cols, 4))

    def long_rows(batches):
        for rows in batches:
            x = rows[cols].to_numpy("float64", na_value=np.nan)
            yield pd.DataFrame({"SK_ID_CURR": np.repeat(rows["SK_ID_CURR"].to_numpy(), len(cols)), "feature": np.tile(cols, len(x)),
                                "cluster": np.tile(labels, len(x)), "was_missing": np.isnan(x).ravel(), "value": fits.filled(x).ravel()})

    return apps.select("SK_ID_CURR", *[F.col(c).cast("double") for c in cols]).mapInPandas(
        long_rows, "SK_ID_CURR long, feature string, cluster int, was_missing boolean, value double")


def pooled_means(completed: DataFrame, cols: list[str], missing: dict[str, int]) -> DataFrame:
    """Each column's mean and variance in every completion, and the mean over all of them with its standard error."""
    stats = completed.groupBy("completion").agg(F.count(F.lit(1)).alias("rows"), *[
        F.struct(F.lit(c).alias("feature"), F.lit(missing[c]).cast("long").alias("n_missing"), F.avg(c).alias("mean"), F.var_samp(c).alias("variance")).alias(f"s{i}")
        for i, c in enumerate(cols)])
    rows = stats.select("completion", "rows", F.inline(F.array(*[f"s{i}" for i in range(len(cols))])))
    column = Window.partitionBy("feature")
    times = F.count(F.lit(1)).over(column)
    error = F.sqrt(F.avg(F.col("variance") / F.col("rows")).over(column) + (1 + 1 / times) * F.var_samp("mean").over(column))
    return rows.select("feature", "completion", "n_missing", "mean", "variance",
                       F.avg("mean").over(column).alias("pooled_mean"), error.alias("pooled_error"))


def multiple_imputation(spark: SparkSession, source_dir: str, times: int = 5, seed: int = 11) -> DataFrame:
    """Column means over several randomly completed applicant tables, with an error that counts what is missing.

    A row's gaps are drawn together from a joint normal distribution of all numeric columns, given the
    cells it has.  The completed tables are stored as ``completed_1`` and so on.
    """
    apps = applications(spark, source_dir)
    cols = numeric_columns(apps, exclude=LABELS)
    fit = fit_joint_normal(apps, cols)
    missing = apps.agg(*[F.count(F.when(F.col(c).isNull(), 1)).alias(c) for c in cols]).first().asDict()
    store, completed = feature_store(spark), None
    for i in range(1, times + 1):
        store.save(f"completed_{i}", with_cells(apps, cols, lambda x, keys, i=i: fit.drawn(x, keys, seed * 1000 + i)))
        table = store.load(f"completed_{i}").withColumn("completion", F.lit(i))
        completed = table if completed is None else completed.unionByName(table)
    return pooled_means(completed, cols, missing)
