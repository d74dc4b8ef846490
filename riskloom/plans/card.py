"""Roll-ups of monthly credit-card balances, per applicant."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.safe import ratio
from ..functions.stats import stat
from ..operators.aggregate import recipe_columns, to_long
from ..operators.clean import range_to_null
from ..sources.tables import read_table

CARD_COLUMNS = ["AMT_BALANCE", "AMT_CREDIT_LIMIT_ACTUAL", "AMT_DRAWINGS_ATM_CURRENT", "AMT_DRAWINGS_CURRENT",
                "AMT_DRAWINGS_OTHER_CURRENT", "AMT_DRAWINGS_POS_CURRENT", "AMT_PAYMENT_CURRENT",
                "CNT_DRAWINGS_ATM_CURRENT", "CNT_DRAWINGS_CURRENT", "CNT_DRAWINGS_OTHER_CURRENT",
                "CNT_INSTALMENT_MATURE_CUM", "MONTHS_BALANCE", "SK_DPD", "SK_DPD_DEF"]
RECIPE_STATS = ["mean", "min", "max", "sum", "var"]


def classic_card(card: DataFrame) -> DataFrame:
    """Five statistics of each of 14 columns and the row count (71)."""
    return card.groupBy("SK_ID_CURR").agg(
        *recipe_columns({c: RECIPE_STATS for c in CARD_COLUMNS}, "CC_{col}_{STAT}"),
        F.count(F.lit(1)).cast("double").alias("CC_COUNT"))


def card_features_classic(spark: SparkSession, source_dir: str) -> DataFrame:
    return to_long(classic_card(read_table(spark, source_dir, "credit_card_balance")), ["SK_ID_CURR"])


def recency_card(card: DataFrame) -> DataFrame:
    """The 79 second-generation card features per applicant (wide)."""
    c = range_to_null(card, {"AMT_DRAWINGS_ATM_CURRENT": 0, "AMT_DRAWINGS_CURRENT": 0})
    order = F.struct(F.col("MONTHS_BALANCE"), F.col("SK_ID_PREV"))
    main = c.groupBy("SK_ID_CURR").agg(
        *recipe_columns({col: RECIPE_STATS for col in CARD_COLUMNS}, "{col}_grouped_by_SK_ID_CURR_with_{stat}"),
        F.count_distinct("SK_ID_PREV").cast("double").alias("credit_card_number_of_loans"),
        F.avg("SK_DPD").alias("credit_card_average_of_days_past_due"),
        stat("sum", "AMT_DRAWINGS_ATM_CURRENT").alias("credit_card_drawings_atm"),
        stat("sum", "AMT_DRAWINGS_CURRENT").alias("credit_card_drawings_total"),
        # mean of consecutive differences telescopes to (last - first) / (n - 1)
        ratio(F.max_by("AMT_BALANCE", order) - F.min_by("AMT_BALANCE", order),
              F.count(F.lit(1)) - 1).alias("credit_card_monthly_diff"),
    )
    per_card = c.groupBy("SK_ID_CURR", "SK_ID_PREV").agg(F.max("CNT_INSTALMENT_MATURE_CUM").alias("_mature"))
    installments = per_card.groupBy("SK_ID_CURR").agg(stat("sum", "_mature").alias("credit_card_total_installments"))
    per_limit = c.groupBy("SK_ID_CURR", "SK_ID_PREV", "AMT_CREDIT_LIMIT_ACTUAL").agg(
        ratio(F.max("AMT_BALANCE"), F.first("AMT_CREDIT_LIMIT_ACTUAL")).alias("_load"))
    loading = per_limit.groupBy("SK_ID_CURR").agg(F.avg("_load").alias("credit_card_avg_loading_of_credit_limit"))
    out = main.join(installments, "SK_ID_CURR", "left").join(loading, "SK_ID_CURR", "left")
    return out.select(
        "*",
        ratio("credit_card_drawings_atm", "credit_card_drawings_total").alias("credit_card_cash_card_ratio"),
        ratio("credit_card_total_installments", "credit_card_number_of_loans").alias("credit_card_installments_per_loan"),
    )


def card_features_recency(spark: SparkSession, source_dir: str) -> DataFrame:
    return to_long(recency_card(read_table(spark, source_dir, "credit_card_balance")), ["SK_ID_CURR"])
