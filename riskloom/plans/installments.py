"""Roll-ups of installment payments, per loan and per applicant."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.safe import positive_part, ratio, ratio_zero
from ..functions.stats import stat
from ..operators.aggregate import recipe_columns
from ..operators.history import latest_group_rows, period_columns, rank_newest, slope_column
from ..operators.quantiles import exact_quantiles
from ..sources.tables import read_table

ORDER_STATS = ("median", "iqr")
AGG_PERIODS = [1, 5, 10, 20, 50, 100]
TREND_PERIODS = [10, 50, 100, 500]
PERIOD_FRACTIONS = [(5, 20), (5, 50), (10, 50), (10, 100), (20, 100)]
SHAPE = ["sum", "mean", "max", "min", "std", "median", "skew", "kurt", "iqr"]
PERIOD_SPECS = [("NUM_INSTALMENT_VERSION", SHAPE), ("installment_paid_late_in_days", SHAPE),
                ("installment_paid_late", ["count", "mean"]), ("installment_paid_over_amount", SHAPE),
                ("installment_paid_over", ["count", "mean"])]
LAST_LOAN_SPECS = [("installment_paid_late_in_days", ["sum", "mean", "max", "min", "std"]),
                   ("installment_paid_late", ["count", "mean"]),
                   ("installment_paid_over_amount", ["sum", "mean", "max", "min", "std"]),
                   ("installment_paid_over", ["count", "mean"])]
RECIPE_COLUMNS = ["AMT_INSTALMENT", "AMT_PAYMENT", "DAYS_ENTRY_PAYMENT", "DAYS_INSTALMENT", "NUM_INSTALMENT_NUMBER",
                  "NUM_INSTALMENT_VERSION"]

# newest first: due day, then the remaining columns, so the order is total up to identical rows
def newest_first() -> list:
    return [F.col("DAYS_INSTALMENT").desc(), F.col("SK_ID_PREV").desc(),
            F.col("DAYS_ENTRY_PAYMENT").desc_nulls_last(), F.col("AMT_PAYMENT").desc_nulls_last(),
            F.col("AMT_INSTALMENT").desc(), F.col("NUM_INSTALMENT_NUMBER").desc(),
            F.col("NUM_INSTALMENT_VERSION").desc()]


# ------------------------------------------------------------------- classic

def classic_installments(ins: DataFrame) -> DataFrame:
    """Paid share, shortfall and time-decayed lateness per loan, then per
    applicant (a mean of loan means is unweighted)."""
    due_sq = F.pow(F.col("DAYS_INSTALMENT"), 2)
    rows = ins.select(
        "SK_ID_PREV", "SK_ID_CURR", "AMT_INSTALMENT", "AMT_PAYMENT", "DAYS_ENTRY_PAYMENT",
        ratio("AMT_PAYMENT", "AMT_INSTALMENT").alias("PAYMENT_PERC"),
        (F.col("AMT_INSTALMENT") - F.col("AMT_PAYMENT")).alias("PAYMENT_DIFF"),
        positive_part(ratio(F.col("DAYS_ENTRY_PAYMENT") - F.col("DAYS_INSTALMENT"), due_sq)).alias("DPD"),
        positive_part(ratio(F.col("DAYS_INSTALMENT") - F.col("DAYS_ENTRY_PAYMENT"), due_sq)).alias("DBD"))
    loan_recipe = {"DPD": ["max", "mean", "sum"], "DBD": ["max", "sum"], "PAYMENT_PERC": ["mean", "sum"],
                   "PAYMENT_DIFF": ["max", "sum"], "AMT_INSTALMENT": ["sum"], "AMT_PAYMENT": ["min", "max", "sum"],
                   "DAYS_ENTRY_PAYMENT": ["max"]}
    loans = rows.groupBy("SK_ID_PREV", "SK_ID_CURR").agg(*recipe_columns(loan_recipe, "{col}_{STAT}"))
    outer = {f"{c}_{s.upper()}": [s] for c, stats in loan_recipe.items() for s in stats}
    return loans.groupBy("SK_ID_CURR").agg(*recipe_columns(outer, "INSTAL_{col}_{STAT}"))


def installment_features_classic(spark: SparkSession, source_dir: str) -> DataFrame:
    return classic_installments(read_table(spark, source_dir, "installments_payments"))


# ------------------------------------------------------------------- recency

def _with_lateness(ins: DataFrame) -> DataFrame:
    late = F.col("DAYS_ENTRY_PAYMENT") - F.col("DAYS_INSTALMENT")
    over = F.col("AMT_PAYMENT") - F.col("AMT_INSTALMENT")
    return ins.select("*", late.alias("installment_paid_late_in_days"),
                      F.coalesce(late > 0, F.lit(False)).cast("int").alias("installment_paid_late"),
                      over.alias("installment_paid_over_amount"),
                      F.coalesce(over > 0, F.lit(False)).cast("int").alias("installment_paid_over"))


def _period_names(period: str) -> list[str]:
    return sorted(f"{period}{c}_{s}" for c, stats in PERIOD_SPECS for s in stats)


def recency_installments(ins: DataFrame) -> DataFrame:
    """The 424 second-generation installment features per applicant (wide):
    recipe statistics, shape statistics over the newest 1..100 and all
    installments, five period fractions, four trends, newest-loan statistics."""
    p = _with_lateness(ins)
    name = "{col}_grouped_by_SK_ID_CURR_with_{stat}"
    shaped = [c for c, stats in PERIOD_SPECS if "median" in stats]
    everything = p.groupBy("SK_ID_CURR").agg(
        *recipe_columns({c: ["mean", "min", "max", "sum", "var"] for c in RECIPE_COLUMNS}, name),
        *period_columns(PERIOD_SPECS, {"all_installment_": None}, skip=ORDER_STATS, limit_all=True),
        *[(F.count(c) == F.count(F.lit(1))).alias(f"_complete_{c}") for c in shaped])
    # whole-history medians and IQRs per applicant come from the distributed
    # exact quantiles, so a very heavy applicant is never held in one task
    values = p.select("SK_ID_CURR", F.explode(F.array(*[
        F.struct(F.lit(c).alias("_c"), F.col(c).cast("double").alias("_x")) for c in shaped])).alias("_s")).select("SK_ID_CURR", "_s.*")
    quartiles = exact_quantiles(values, ["SK_ID_CURR", "_c"], "_x", [0.25, 0.5, 0.75], out="_q{i}").groupBy("SK_ID_CURR").agg(*[
        F.max(F.when(F.col("_c") == c, F.col(f"_q{i}"))).alias(f"_{c}_q{i}") for c in shaped for i in range(3)])
    everything = everything.join(quartiles, "SK_ID_CURR", "left")
    for c in shaped:
        everything = everything.withColumn(f"all_installment_{c}_median", F.col(f"_{c}_q1")).withColumn(
            f"all_installment_{c}_iqr", F.when(F.col(f"_complete_{c}"), F.col(f"_{c}_q2") - F.col(f"_{c}_q0"))).drop(*[f"_{c}_q{i}" for i in range(3)])
    everything = everything.drop(*[f"_complete_{c}" for c in shaped])
    ranked = rank_newest(p, "SK_ID_CURR", newest_first(), k_max=max(TREND_PERIODS + AGG_PERIODS))
    recent = ranked.groupBy("SK_ID_CURR").agg(
        *period_columns(PERIOD_SPECS, {f"last_{k}_": k for k in AGG_PERIODS}),
        *[slope_column(c, "rn", k).alias(f"{k}_period_trend_{c}")
          for k in TREND_PERIODS for c in ["installment_paid_late_in_days", "installment_paid_over_amount"]])
    fractions = []
    for short, long in PERIOD_FRACTIONS:
        for s_name, l_name in zip(_period_names(f"last_{short}_"), _period_names(f"last_{long}_")):
            frac = s_name.replace(f"_{short}_", f"_{short}by{long}_fraction_", 1)
            fractions.append(ratio_zero(s_name, l_name).alias(frac))
    recent = recent.select("*", *fractions)
    last = latest_group_rows(p, ranked, "SK_ID_CURR", "SK_ID_PREV").groupBy("SK_ID_CURR").agg(
        *period_columns(LAST_LOAN_SPECS, {"last_loan_": None}))
    return everything.join(recent, "SK_ID_CURR", "left").join(last, "SK_ID_CURR", "left")


def installment_features_recency(spark: SparkSession, source_dir: str) -> DataFrame:
    return recency_installments(read_table(spark, source_dir, "installments_payments"))


def recent_lateness(ins: DataFrame) -> DataFrame:
    """Lateness over the newest 5, 10 and all rows, its trend over the newest
    10, and the newest loan's row count and mean lateness."""
    p = ins.select("*", (F.col("DAYS_ENTRY_PAYMENT") - F.col("DAYS_INSTALMENT")).alias("late"))
    overall = p.groupBy("SK_ID_CURR").agg(F.avg("late").alias("late_mean_all"))
    ranked = rank_newest(p, "SK_ID_CURR", newest_first(), k_max=10)
    recent = ranked.groupBy("SK_ID_CURR").agg(
        stat("mean", "late", F.col("rn") <= 5).alias("late_mean_last_5"),
        stat("mean", "late", F.col("rn") <= 10).alias("late_mean_last_10"),
        F.avg(F.coalesce(F.col("late") > 0, F.lit(False)).cast("double")).alias("late_share_last_10"),
        slope_column("late", "rn", 10).alias("late_trend_last_10"))
    last = latest_group_rows(p, ranked, "SK_ID_CURR", "SK_ID_PREV").groupBy("SK_ID_CURR").agg(
        F.count(F.lit(1)).alias("last_loan_rows"), F.avg("late").alias("last_loan_late_mean"))
    out = overall.join(recent, "SK_ID_CURR").join(last, "SK_ID_CURR")
    return out.select("SK_ID_CURR", "late_mean_last_5", "late_mean_last_10", "late_mean_all", "late_share_last_10",
                      "late_trend_last_10", "last_loan_rows", "last_loan_late_mean")


def installment_recent_lateness(spark: SparkSession, source_dir: str) -> DataFrame:
    return recent_lateness(read_table(spark, source_dir, "installments_payments"))
