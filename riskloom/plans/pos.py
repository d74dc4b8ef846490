"""Roll-ups of monthly cash-loan (POS) balances, per applicant."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.safe import ratio
from ..operators.aggregate import recipe_columns, to_long
from ..operators.encode import fit_one_hot, one_hot
from ..operators.history import latest_group_rows, latest_value, period_columns, rank_newest, slope_column
from ..sources.fitted import Part, fresh
from ..sources.tables import read_table

PERIODS = {"all_installment_": None, "last_6_": 6, "last_12_": 12, "last_30_": 30}
TRENDS = [6, 12]
FLAGS = ["pos_cash_paid_late", "pos_cash_paid_late_with_tolerance"]
DELAYS = ["SK_DPD", "SK_DPD_DEF"]


def _with_flags(pos: DataFrame) -> DataFrame:
    return pos.select("*", (F.col("SK_DPD") > 0).cast("int").alias("pos_cash_paid_late"),
                      (F.col("SK_DPD_DEF") > 0).cast("int").alias("pos_cash_paid_late_with_tolerance"))


def recency_pos(pos: DataFrame) -> DataFrame:
    """The 100 second-generation POS features per applicant (wide)."""
    p = _with_flags(pos)
    newest_first = [F.col("MONTHS_BALANCE").desc(), F.col("SK_ID_PREV").desc()]
    newest_order = [F.col("MONTHS_BALANCE"), F.col("SK_ID_PREV")]
    period_specs = [(f, ["count", "mean"]) for f in FLAGS] + \
                   [(d, ["sum", "mean", "max", "std", "skew", "kurt"]) for d in DELAYS]
    name = "{col}_grouped_by_SK_ID_CURR_with_{stat}"
    everything = p.groupBy("SK_ID_CURR").agg(
        *recipe_columns({c: ["mean", "min", "max", "sum", "var"] for c in ["MONTHS_BALANCE", "SK_DPD", "SK_DPD_DEF"]},
                        name),
        latest_value("CNT_INSTALMENT_FUTURE", newest_order).cast("double").alias("pos_cash_remaining_installments"),
        F.count(F.when(F.col("NAME_CONTRACT_STATUS") == "Completed", 1)).cast("double")
        .alias("pos_cash_completed_contracts"),
        F.count(F.lit(1)).cast("double").alias("POS_COUNT"),
        *period_columns(period_specs, {"all_installment_": None}),
    )
    k_max = max(max(v for v in PERIODS.values() if v), max(TRENDS))
    ranked = rank_newest(p, "SK_ID_CURR", newest_first, k_max=k_max)
    recent = ranked.groupBy("SK_ID_CURR").agg(
        *period_columns(period_specs, {k: v for k, v in PERIODS.items() if v}),
        *[slope_column(c, "rn", k).alias(f"{k}_period_trend_{c}")
          for k in TRENDS for c in ["SK_DPD", "SK_DPD_DEF", "CNT_INSTALMENT_FUTURE"]])
    last = latest_group_rows(p, ranked, "SK_ID_CURR", "SK_ID_PREV").groupBy("SK_ID_CURR").agg(
        *period_columns([("pos_cash_paid_late", ["count", "sum", "mean"]),
                         ("pos_cash_paid_late_with_tolerance", ["mean"])] +
                        [(d, ["sum", "mean", "max", "std"]) for d in DELAYS], {"last_loan_": None}))
    return everything.join(recent, "SK_ID_CURR", "left").join(last, "SK_ID_CURR", "left")


def pos_features_recency(spark: SparkSession, source_dir: str) -> DataFrame:
    return to_long(recency_pos(read_table(spark, source_dir, "pos_cash_balance")), ["SK_ID_CURR"])


def classic_pos(pos: DataFrame, part: Part = fresh) -> DataFrame:
    """First-generation block: delays, time-decayed unpaid ratio, status
    shares and the row count."""
    vocab = fit_one_hot(pos, ["NAME_CONTRACT_STATUS"], part=part, part_name="pos_one_hot")
    p = pos.withColumn("TIME_DECAYED_UNPAYED_RATIO",
                       ratio(ratio("CNT_INSTALMENT_FUTURE", "CNT_INSTALMENT"),
                             F.pow(F.col("MONTHS_BALANCE").cast("double"), 2)))
    encoded, dummies = one_hot(p, vocab, null_indicator=True)
    recipe = {"MONTHS_BALANCE": ["max", "mean", "size"], "SK_DPD": ["max", "mean"], "SK_DPD_DEF": ["max", "mean"],
              "TIME_DECAYED_UNPAYED_RATIO": ["max", "mean", "size", "sum"]}
    return encoded.groupBy("SK_ID_CURR").agg(
        *recipe_columns(recipe, "POS_{col}_{STAT}"),
        *[F.avg(c).alias(f"POS_{c}_MEAN") for c in dummies],
        F.count(F.lit(1)).cast("double").alias("POS_COUNT"))


def pos_features_classic(spark: SparkSession, source_dir: str) -> DataFrame:
    return classic_pos(read_table(spark, source_dir, "pos_cash_balance"))
