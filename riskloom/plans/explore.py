"""Exploration jobs over the application and history tables: completeness,
cardinality, categories, correlations, densities, samples and folds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ByteType, DoubleType, FloatType, ShortType

from ..functions.safe import ratio
from ..operators import correlation as corr_ops
from ..operators import profile
from ..operators.clean import numeric_columns, string_columns
from ..operators.sampling import assign_folds as assign_folds_op
from ..operators.sampling import sample_rows
from ..sources.tables import applications, read_table
from ..session import stored

HISTORY_TABLES = ["bureau", "bureau_balance", "previous_application", "pos_cash_balance", "installments_payments",
                  "credit_card_balance"]
NULLITY_CUTOFFS = [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]
FOLD_SEED = 1001
SAMPLE_SEED = 2018


def _train(spark, source_dir):
    return read_table(spark, source_dir, "application_train")


def null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return profile.null_profile(_train(spark, source_dir))


def nullity_filter(spark: SparkSession, source_dir: str) -> DataFrame:
    return profile.nullity_filter(_train(spark, source_dir), NULLITY_CUTOFFS)


def nullity_sort(spark: SparkSession, source_dir: str) -> DataFrame:
    return profile.nullity_sort(_train(spark, source_dir), "SK_ID_CURR")


def _feature_columns(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c not in ("SK_ID_CURR", "TARGET")]


def cardinality_split(spark: SparkSession, source_dir: str) -> DataFrame:
    apps = applications(spark, source_dir)
    return profile.cardinality_split(apps, _feature_columns(apps))


def drop_invariant_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    apps = applications(spark, source_dir)
    return profile.invariant_columns(apps, _feature_columns(apps))


def category_value_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    apps = applications(spark, source_dir)
    return profile.value_counts(apps, string_columns(apps))


def class_density(spark: SparkSession, source_dir: str) -> DataFrame:
    return profile.class_density(_train(spark, source_dir), ["EXT_SOURCE_1", "EXT_SOURCE_2", "EXT_SOURCE_3"], "TARGET")


def _numeric_train(spark, source_dir) -> tuple[DataFrame, list[str]]:
    train = _train(spark, source_dir)
    return train, numeric_columns(train, exclude=("SK_ID_CURR",))


def correlation_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    train, cols = _numeric_train(spark, source_dir)
    return corr_ops.correlation_matrix(train, cols)


def target_correlation(spark: SparkSession, source_dir: str) -> DataFrame:
    return corr_ops.target_correlation(correlation_matrix(spark, source_dir), "TARGET")


def correlated_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    return corr_ops.correlated_pairs(correlation_matrix(spark, source_dir).transform(stored))


def correlated_subset(spark: SparkSession, source_dir: str) -> DataFrame:
    corr = correlation_matrix(spark, source_dir).transform(stored)
    return corr_ops.correlated_subset(corr, corr_ops.correlated_pairs(corr))


def nullity_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    return corr_ops.nullity_clusters(spark, _train(spark, source_dir))


def sample_applicants(spark: SparkSession, source_dir: str, n: int = 20000, seed: int = SAMPLE_SEED) -> DataFrame:
    return sample_rows(_train(spark, source_dir).select("SK_ID_CURR", "TARGET"), "SK_ID_CURR", n, seed)


def assign_folds(spark: SparkSession, source_dir: str, k: int = 5, seed: int = FOLD_SEED) -> DataFrame:
    train = _train(spark, source_dir).select("SK_ID_CURR", "TARGET")
    return assign_folds_op(train, "SK_ID_CURR", k, seed, stratify="TARGET").select("SK_ID_CURR", "fold")


def class_weights(spark: SparkSession, source_dir: str) -> DataFrame:
    counts = _train(spark, source_dir).agg(
        F.count(F.when(F.col("TARGET") == 0, 1)).alias("n_neg"), F.count(F.when(F.col("TARGET") == 1, 1)).alias("n_pos"))
    return counts.select("n_neg", "n_pos", ratio("n_neg", "n_pos").alias("positive_weight"),
                         ratio("n_pos", "n_neg").alias("imbalance_ratio"))


# ------------------------------------------------------------ approximations

def approx_peer_medians(spark: SparkSession, source_dir: str, accuracy: int = 1000) -> DataFrame:
    """Approximate organisation-type median income (rank error at most
    n / accuracy), for applicant tables too large for exact medians."""
    apps = applications(spark, source_dir).select("SK_ID_CURR", "ORGANIZATION_TYPE", "AMT_INCOME_TOTAL")
    groups = apps.where(F.col("ORGANIZATION_TYPE").isNotNull() & (F.col("ORGANIZATION_TYPE") != "XNA")).groupBy(
        "ORGANIZATION_TYPE").agg(F.percentile_approx("AMT_INCOME_TOTAL", 0.5, accuracy).alias("income_org_median"))
    out = apps.join(groups, "ORGANIZATION_TYPE", "left")
    return out.select("SK_ID_CURR", "ORGANIZATION_TYPE",
                      F.col("income_org_median").cast("double").alias("income_org_median"))


def _sketch_input(field) -> F.Column:
    """HLL sketches take ints, longs, strings or bytes: doubles are keyed by
    their shortest decimal form, with -0.0 folded into 0.0."""
    c = F.col(field.name)
    if isinstance(field.dataType, (DoubleType, FloatType)):
        return (c + F.lit(0.0)).cast("string")
    if isinstance(field.dataType, (ShortType, ByteType)):
        return c.cast("int")
    return c


def approx_distinct_profile(spark: SparkSession, source_dir: str, lg_k: int = 14,
                            exact_below: int = 200) -> DataFrame:
    """HyperLogLog distinct counts (relative error about 1.04 / 2^(lg_k/2))
    of every history-table column; columns whose estimate is small are
    counted exactly in a second, narrow pass."""
    parts = []
    for table in HISTORY_TABLES:
        df = read_table(spark, source_dir, table)
        row = df.agg(F.count(F.lit(1)).alias("__n"), *[
            F.hll_sketch_estimate(F.hll_sketch_agg(_sketch_input(f), lg_k)).alias(f.name)
            for f in df.schema.fields]).first()
        small = [c for c in df.columns if row[c] < exact_below]
        exact = df.agg(*[F.count_distinct(c).alias(c) for c in small]).first() if small else {}
        for c in df.columns:
            parts.append((table, c, int(exact[c] if c in small else row[c]), int(row["__n"])))
    return spark.createDataFrame(parts, "table_name string, column_name string, approx_distinct bigint, n_rows bigint")


def approx_payment_quantiles(spark: SparkSession, source_dir: str, accuracy: int = 10000) -> DataFrame:
    """Quartiles of every numeric payment column (rank error at most n / accuracy)."""
    ins = read_table(spark, source_dir, "installments_payments")
    cols = numeric_columns(ins, exclude=("SK_ID_PREV", "SK_ID_CURR"))
    qs = [0.25, 0.5, 0.75]
    agg = ins.agg(*[F.percentile_approx(F.col(c).cast("double"), qs, accuracy).alias(f"q_{c}") for c in cols],
                  *[F.count(c).alias(f"n_{c}") for c in cols])
    structs = [F.struct(F.lit(c).alias("column_name"), F.lit(q).alias("q"), F.col(f"q_{c}")[i].alias("value"),
                        F.col(f"n_{c}").alias("n")) for c in cols for i, q in enumerate(qs)]
    return agg.select(F.explode(F.array(*structs)).alias("_s")).select("_s.*")
