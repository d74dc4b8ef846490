"""Jobs over feature-importance reports (real, null-label and drift runs)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.safe import ratio
from ..operators.profile import equal_width_histogram
from ..operators.quantiles import exact_median
from ..sources.tables import read_table


def _reports(spark, source_dir):
    return read_table(spark, source_dir, "importance_reports")


def importance_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    rep = _reports(spark, source_dir)
    stats = rep.groupBy("report", "feature").agg(F.count(F.lit(1)).alias("n_rows"),
                                                 F.avg("importance").alias("importance_mean"))
    med = exact_median(rep.where(F.col("report").isNotNull()), ["report", "feature"], "importance", out="importance_median")
    out = stats.join(med, ["report", "feature"], "left")
    return out.select("report", "feature", "n_rows", "importance_mean", "importance_median",
                      (F.col("importance_median") == 0).alias("useless"))


def select_by_importance(reports: DataFrame, cut: float = 12.0) -> DataFrame:
    """Importance-ratio selection: real over null importance (0 becomes
    0.0001) and mean-over-runs drift importance relative to each run's median."""
    real = reports.where(F.col("report") == "real").groupBy("feature").agg(F.avg("importance").alias("real_importance"))
    null = reports.where(F.col("report") == "null").groupBy("feature").agg(F.avg("importance").alias("_null"))
    null = null.select("feature", F.when(F.col("_null") == 0, F.lit(0.0001)).otherwise(F.col("_null"))
                       .alias("null_importance"))
    drift_runs = reports.where(F.col("report") == "drift").groupBy("run", "feature").agg(
        F.avg("importance").alias("_m"))
    run_median = exact_median(drift_runs, ["run"], "_m", out="_med")
    n_runs = drift_runs.select("run").distinct().count()
    rel = drift_runs.join(run_median, "run").select("run", "feature", ratio("_m", "_med").alias("_rel"))
    drift = rel.groupBy("feature").agg(F.avg("_rel").alias("drift_importance"), F.count_distinct("run").alias("_runs"))
    drift = drift.where(F.col("_runs") == n_runs).drop("_runs")
    out = real.join(null, "feature").join(drift, "feature")
    out = out.withColumn("reweighted_importance", F.col("real_importance") / F.col("null_importance"))
    return out.select("feature", "real_importance", "null_importance", "drift_importance", "reweighted_importance",
                      ((F.col("reweighted_importance") <= cut) & (F.col("drift_importance") > 1)).alias("flagged"))


def feature_selection_by_null_importance(spark: SparkSession, source_dir: str) -> DataFrame:
    return select_by_importance(_reports(spark, source_dir))


def top_features_by_importance(spark: SparkSession, source_dir: str, k: int = 40) -> DataFrame:
    """All 'real' rows of the k features with the highest mean importance."""
    real = _reports(spark, source_dir).where(F.col("report") == "real")
    means = real.groupBy("feature").agg(F.avg("importance").alias("mean_importance"))
    top = means.orderBy(F.col("mean_importance").desc(), F.col("feature").asc()).limit(k).collect()
    ranks = spark.createDataFrame([(r["feature"], i + 1, r["mean_importance"]) for i, r in enumerate(top)],
                                  "feature string, rank int, mean_importance double")
    return real.join(F.broadcast(ranks), "feature").select("feature", "fold", "run", "importance", "rank",
                                                           "mean_importance")


def feature_set_ops(spark: SparkSession, source_dir: str) -> DataFrame:
    rep = _reports(spark, source_dir)
    a = rep.where(F.col("report") == "real").select("feature").distinct().withColumn("in_real", F.lit(True))
    n = rep.where(F.col("report") == "null").select("feature").distinct().withColumn("in_null", F.lit(True))
    both = a.join(n, "feature", "full_outer")
    return both.select("feature", F.coalesce("in_real", F.lit(False)).alias("in_real"),
                       F.coalesce("in_null", F.lit(False)).alias("in_null"))


def importance_histogram(spark: SparkSession, source_dir: str, bins: int = 100) -> DataFrame:
    rep = _reports(spark, source_dir).where(F.col("report").isin("real", "null"))
    means = rep.groupBy("report", "feature").agg(F.avg("importance").alias("m"))
    return equal_width_histogram(means, "report", "m", bins, {"real": 50.0, "null": 100.0})
