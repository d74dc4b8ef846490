"""Searches over the default model: which weak features to drop, and how to
sample rows and columns.  All candidates of a search are trained side by side."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.boosting import Growth, Variant, out_of_fold_scores
from ..operators.evaluate import roc_auc
from ..session import unique_dir
from ..sources.tables import read_table
from .matrix import stored_matrix
from .training import CV_SEED, K, training_folds

CUTS = (-1.0, 1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 10.0, 12.0)
COLUMN_SHARE, ROW_SHARE = 0.2, 0.8715623
SETTINGS = {"baseline": {}, "columns_low": {"column_share": 0.05}, "columns_high": {"column_share": 0.9497036},
            "rows_low": {"row_share": 0.6}, "rows_all": {"row_share": 1.0}, "weighted": {"weighted": True}}


def importance_ratios(reports: DataFrame) -> DataFrame:
    """``(feature, ratio)``: mean real importance over mean null importance, a null mean of 0
    becoming 0.0001, for features with rows in both reports."""
    def mean(report: str) -> DataFrame:
        return reports.where(F.col("report") == report).groupBy("feature").agg(F.avg("importance").alias(report))
    null = F.when(F.col("null") == 0, 0.0001).otherwise(F.col("null"))
    return mean("real").join(mean("null"), "feature").select("feature", (F.col("real") / null).alias("ratio"))


def _trained(spark: SparkSession, source_dir: str, variants: list[Variant], growth: Growth) -> tuple[DataFrame, str]:
    """Out-of-fold scores of every variant, stored, and the folder that holds them."""
    matrix = stored_matrix(spark, source_dir)
    features = [c for c in matrix.columns if c not in ("SK_ID_CURR", "TARGET")]
    data = matrix.join(training_folds(matrix, "TARGET", CV_SEED), "SK_ID_CURR")
    out = unique_dir(spark, "reports/model_search")
    out_of_fold_scores(data, features, variants, growth, K).write.parquet(f"{out}/scores")
    return spark.read.parquet(f"{out}/scores"), out


def feature_drop_cut_search(spark: SparkSession, source_dir: str, growth: Growth = Growth()) -> DataFrame:
    """For each importance-ratio cut: features listed, matrix columns dropped, and the AUC
    without them.  Cuts that leave the same columns share one model.  The drop lists and the
    scores are written."""
    # one row for each feature name, whatever the number of applicants
    ratios = {r["feature"]: r["ratio"] for r in importance_ratios(read_table(spark, source_dir, "importance_reports")).collect()}
    columns = [c for c in stored_matrix(spark, source_dir).columns if c not in ("SK_ID_CURR", "TARGET")]
    listed = {cut: sorted(f for f, ratio in ratios.items() if ratio is not None and ratio <= cut) if cut != -1 else [] for cut in CUTS}
    left = {cut: tuple(c for c in columns if c not in set(names)) for cut, names in listed.items()}
    names = {kept: f"{len(kept)} columns, {i}" for i, kept in enumerate(dict.fromkeys(left.values()))}
    scores, out = _trained(spark, source_dir, [Variant(name, kept, COLUMN_SHARE) for kept, name in names.items()], growth)
    spark.createDataFrame([(cut, f) for cut, fs in listed.items() for f in fs], "cut double, feature string").write.parquet(f"{out}/dropped")
    cuts = spark.createDataFrame([(cut, len(listed[cut]), len(columns) - len(left[cut]), names[left[cut]]) for cut in CUTS],
                                 "cut double, n_listed long, n_dropped long, variant string")
    return cuts.join(roc_auc(scores, ["variant"], "TARGET", "score"), "variant", "left").select("cut", "n_listed", "n_dropped", "auc")


def boosting_setting_search(spark: SparkSession, source_dir: str, growth: Growth = Growth()) -> DataFrame:
    """One change at a time to row sampling, column sampling and class weights, on the same folds.
    A setting improves if its AUC exceeds the baseline's by more than the spread of the baseline's folds."""
    columns = tuple(c for c in stored_matrix(spark, source_dir).columns if c not in ("SK_ID_CURR", "TARGET"))
    variants = [Variant(name, columns, **({"column_share": COLUMN_SHARE, "row_share": ROW_SHARE} | change)) for name, change in SETTINGS.items()]
    scores, _ = _trained(spark, source_dir, variants, growth)
    settings = spark.createDataFrame([(v.name, v.column_share, v.row_share, v.weighted) for v in variants],
                                     "setting string, column_share double, row_share double, weighted boolean")
    found = (settings.join(roc_auc(scores, ["variant"], "TARGET", "score").select(F.col("variant").alias("setting"), "auc"), "setting", "left")
             .join(roc_auc(scores, ["variant", "fold"], "TARGET", "score").groupBy(F.col("variant").alias("setting")).agg(F.stddev_pop("auc").alias("auc_std")), "setting", "left")
             .join(scores.groupBy(F.col("variant").alias("setting")).agg(F.avg("score").alias("mean_score")), "setting", "left"))
    baseline = F.broadcast(found.where("setting = 'baseline'").select((F.col("auc") + F.col("auc_std")).alias("bar"), F.lit(1).alias("one")))
    return found.withColumn("one", F.lit(1)).join(baseline, "one", "left").select(
        *found.columns, F.coalesce(F.col("auc") > F.col("bar"), F.lit(False)).alias("improves"))
