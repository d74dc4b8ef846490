"""Bureau roll-ups: outside credits and their monthly statuses, per applicant."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.safe import ratio
from ..functions.stats import stat
from ..operators.aggregate import recipe_columns, segment_columns, share_columns, to_long
from ..operators.clean import range_to_null
from ..operators.encode import fit_one_hot, one_hot
from ..operators.joins import denormalize
from ..sources.fitted import Part, fresh
from ..sources.tables import applications, read_table

BALANCE_STATUSES = ["C", "X", "0", "1", "2", "3", "4", "5"]

RECENCY_COLUMNS = ["DAYS_CREDIT", "AMT_ANNUITY", "AMT_CREDIT_SUM", "AMT_CREDIT_SUM_DEBT", "AMT_CREDIT_SUM_LIMIT",
                   "AMT_CREDIT_SUM_OVERDUE", "AMT_CREDIT_MAX_OVERDUE", "CNT_CREDIT_PROLONG", "CREDIT_DAY_OVERDUE",
                   "DAYS_CREDIT_ENDDATE", "DAYS_CREDIT_UPDATE"]
RECIPE_STATS = ["mean", "min", "max", "sum", "var"]

CLASSIC_NUMERIC = {
    "DAYS_CREDIT": ["min", "max", "mean", "var"],
    "DAYS_CREDIT_ENDDATE": ["min", "max", "mean"],
    "DAYS_CREDIT_UPDATE": ["mean"],
    "CREDIT_DAY_OVERDUE": ["max", "mean"],
    "AMT_CREDIT_MAX_OVERDUE": ["mean"],
    "AMT_CREDIT_SUM": ["max", "mean", "sum"],
    "AMT_CREDIT_SUM_DEBT": ["max", "mean", "sum"],
    "AMT_CREDIT_SUM_OVERDUE": ["mean"],
    "AMT_CREDIT_SUM_LIMIT": ["mean", "sum"],
    "AMT_ANNUITY": ["max", "mean"],
    "CNT_CREDIT_PROLONG": ["sum"],
    "MONTHS_BALANCE_MIN": ["min"],
    "MONTHS_BALANCE_MAX": ["max"],
    "MONTHS_BALANCE_SIZE": ["mean", "sum"],
}


def balance_rollup(balance: DataFrame, statuses=BALANCE_STATUSES, include_null: bool = False) -> DataFrame:
    """Per bureau credit: first and last month, row count and status shares."""
    return balance.groupBy("SK_ID_BUREAU").agg(
        F.min("MONTHS_BALANCE").alias("MONTHS_BALANCE_MIN"),
        F.max("MONTHS_BALANCE").alias("MONTHS_BALANCE_MAX"),
        F.count(F.lit(1)).alias("MONTHS_BALANCE_SIZE"),
        *share_columns("STATUS", statuses, name="{col}_{value}_MEAN", include_null=include_null))


def bureau_balance_status_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    return balance_rollup(read_table(spark, source_dir, "bureau_balance"))


def recency_bureau(bureau: DataFrame) -> DataFrame:
    """The 68 second-generation bureau features per applicant (wide)."""
    b = range_to_null(bureau, {"DAYS_CREDIT_ENDDATE": -40000, "DAYS_CREDIT_UPDATE": -40000,
                               "DAYS_ENDDATE_FACT": -40000})
    name = "{col}_grouped_by_SK_ID_CURR_with_{stat}"
    agg = b.groupBy("SK_ID_CURR").agg(
        *recipe_columns({c: RECIPE_STATS for c in RECENCY_COLUMNS}, name),
        stat("count", "CREDIT_TYPE").cast("double").alias("CREDIT_TYPE_grouped_by_SK_ID_CURR_with_count"),
        stat("size", "CREDIT_ACTIVE").cast("double").alias("CREDIT_ACTIVE_grouped_by_SK_ID_CURR_with_size"),
        F.count("DAYS_CREDIT").cast("double").alias("bureau_number_of_past_loans"),
        F.count_distinct("CREDIT_TYPE").cast("double").alias("bureau_number_of_loan_types"),
        F.avg((~F.col("CREDIT_ACTIVE").eqNullSafe("Closed")).cast("double")).alias("bureau_credit_active_binary"),
        F.avg(F.coalesce(F.col("DAYS_CREDIT_ENDDATE") > 0, F.lit(False)).cast("double"))
        .alias("bureau_credit_enddate_percentage"),
        stat("sum", "AMT_CREDIT_SUM_DEBT").alias("bureau_total_customer_debt"),
        stat("sum", "AMT_CREDIT_SUM").alias("bureau_total_customer_credit"),
        stat("sum", "AMT_CREDIT_SUM_OVERDUE").alias("bureau_total_customer_overdue"),
        stat("sum", "CNT_CREDIT_PROLONG").alias("bureau_average_creditdays_prolonged"),
    )
    return agg.select(
        "*",
        ratio("bureau_number_of_past_loans", "bureau_number_of_loan_types").alias("bureau_average_of_past_loans_per_type"),
        ratio("bureau_total_customer_debt", "bureau_total_customer_credit").alias("bureau_debt_credit_ratio"),
        ratio("bureau_total_customer_overdue", "bureau_total_customer_debt").alias("bureau_overdue_debt_ratio"),
    )


def bureau_features_recency(spark: SparkSession, source_dir: str) -> DataFrame:
    return to_long(recency_bureau(read_table(spark, source_dir, "bureau")), ["SK_ID_CURR"])


def classic_bureau(bureau: DataFrame, balance: DataFrame, part: Part = fresh) -> DataFrame:
    """First-generation bureau block: balance months per credit, 27
    statistics each for all, active and closed credits, category shares."""
    cats = ["CREDIT_ACTIVE", "CREDIT_CURRENCY", "CREDIT_TYPE"]
    vocab = fit_one_hot(bureau, cats, part=part, part_name="bureau_one_hot")
    bb = balance_rollup(balance, include_null=True)
    bb_shares = [c for c in bb.columns if c.startswith("STATUS_")]
    joined = bureau.join(bb, "SK_ID_BUREAU", "left")
    encoded, dummies = one_hot(joined, vocab, null_indicator=True, keep_original=True)
    num = recipe_columns(CLASSIC_NUMERIC, "BURO_{col}_{STAT}")
    shares = [F.avg(c).alias(f"BURO_{c}_MEAN") for c in dummies] + \
             [F.avg(c).alias(f"BURO_{c}_MEAN_MEAN") for c in bb_shares]
    segments = {"ACTIVE": F.col("CREDIT_ACTIVE") == "Active", "CLOSED": F.col("CREDIT_ACTIVE") == "Closed"}
    seg = segment_columns(segments, CLASSIC_NUMERIC, "{segment}_{col}_{STAT}")
    return encoded.groupBy("SK_ID_CURR").agg(*num, *shares, *seg)


def bureau_features_classic(spark: SparkSession, source_dir: str) -> DataFrame:
    return classic_bureau(read_table(spark, source_dir, "bureau"), read_table(spark, source_dir, "bureau_balance"))


def raw_history_denormalize(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per (applicant, bureau credit), bureau columns prefixed."""
    spine = applications(spark, source_dir).select("SK_ID_CURR")
    bureau = read_table(spark, source_dir, "bureau")
    out = denormalize(spine, bureau, "SK_ID_CURR", "bureau__")
    return out.select("SK_ID_CURR", *[f"bureau__{c}" for c in bureau.columns if c != "SK_ID_CURR"])
