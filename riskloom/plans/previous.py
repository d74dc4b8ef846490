"""Roll-ups of earlier applications at this lender, per applicant."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.safe import ratio
from ..operators.aggregate import recipe_columns, segment_columns, to_long
from ..operators.clean import sentinel_to_null, string_columns
from ..operators.encode import fit_one_hot, one_hot
from ..operators.history import latest_value, rank_newest
from ..sources.fitted import Part, fresh
from ..sources.tables import read_table

NO_DATE = ["DAYS_FIRST_DRAWING", "DAYS_FIRST_DUE", "DAYS_LAST_DUE_1ST_VERSION", "DAYS_LAST_DUE", "DAYS_TERMINATION"]
RECENCY_COLUMNS = ["AMT_ANNUITY", "AMT_APPLICATION", "AMT_CREDIT", "AMT_DOWN_PAYMENT", "AMT_GOODS_PRICE",
                   "CNT_PAYMENT", "DAYS_DECISION", "HOUR_APPR_PROCESS_START", "RATE_DOWN_PAYMENT"]
RECIPE_STATS = ["mean", "min", "max", "sum", "var"]
TAIL_COLUMNS = [("CNT_PAYMENT", "previous_application_term_of_last_{k}_credits_mean"),
                ("DAYS_DECISION", "previous_application_days_decision_about_last_{k}_credits_mean"),
                ("DAYS_FIRST_DRAWING", "previous_application_days_first_drawing_last_{k}_credits_mean")]

CLASSIC_NUMERIC = {
    "AMT_ANNUITY": ["min", "max", "mean"],
    "AMT_APPLICATION": ["min", "max", "mean"],
    "AMT_CREDIT": ["min", "max", "mean"],
    "APP_CREDIT_PERC": ["min", "max", "mean", "var"],
    "AMT_DOWN_PAYMENT": ["min", "max", "mean"],
    "AMT_GOODS_PRICE": ["min", "max", "mean"],
    "HOUR_APPR_PROCESS_START": ["min", "max", "mean"],
    "RATE_DOWN_PAYMENT": ["min", "max", "mean"],
    "DAYS_DECISION": ["min", "max", "mean"],
    "CNT_PAYMENT": ["mean", "sum"],
    "HUMAN_EVAL": ["min", "max", "mean", "sum"],
    "TIME_DECAYED_HUMAN_EVAL": ["sum"],
}


def approval_decay_columns() -> list:
    """Asked over granted, signed approval (+1 approved, -1 refused, else 0)
    and the approval decayed by the squared age of the decision."""
    human = (F.when(F.col("NAME_CONTRACT_STATUS") == "Approved", 1)
             .when(F.col("NAME_CONTRACT_STATUS") == "Refused", -1).otherwise(0)).cast("int")
    return [ratio("AMT_APPLICATION", "AMT_CREDIT").alias("APP_CREDIT_PERC"),
            human.alias("HUMAN_EVAL"),
            ratio(human, F.pow(F.col("DAYS_DECISION").cast("double"), 2)).alias("TIME_DECAYED_HUMAN_EVAL")]


def previous_approval_decay(spark: SparkSession, source_dir: str) -> DataFrame:
    prev = read_table(spark, source_dir, "previous_application")
    return prev.select("SK_ID_PREV", "SK_ID_CURR", *approval_decay_columns())


def recency_previous(prev: DataFrame) -> DataFrame:
    """The 65 second-generation features per applicant (wide)."""
    p = sentinel_to_null(prev, {c: [365243] for c in NO_DATE})
    newest_first = [F.col("DAYS_DECISION").desc(), F.col("SK_ID_PREV").desc()]
    newest_order = [F.col("DAYS_DECISION"), F.col("SK_ID_PREV")]
    name = "{col}_grouped_by_SK_ID_CURR_with_{stat}"
    main = p.groupBy("SK_ID_CURR").agg(
        *recipe_columns({c: RECIPE_STATS for c in RECENCY_COLUMNS}, name),
        (latest_value("NAME_CONTRACT_STATUS", newest_order) == "Approved").cast("double")
        .alias("previous_application_prev_was_approved"),
        (latest_value("NAME_CONTRACT_STATUS", newest_order) == "Refused").cast("double")
        .alias("previous_application_prev_was_refused"),
        (latest_value("NAME_CONTRACT_TYPE", newest_order) == "Revolving loans").cast("double")
        .alias("prev_applications_prev_was_revolving_loan"),
        F.count_distinct("SK_ID_PREV").cast("double").alias("previous_application_number_of_prev_application"),
        F.avg((F.col("NAME_CONTRACT_STATUS") == "Refused").cast("double"))
        .alias("previous_application_fraction_of_refused_applications"),
    )
    main = main.withColumns({c: F.coalesce(F.col(c), F.lit(0.0)) for c in [
        "previous_application_prev_was_approved", "previous_application_prev_was_refused",
        "prev_applications_prev_was_revolving_loan"]})
    ranked = rank_newest(p.select("SK_ID_CURR", "SK_ID_PREV", "DAYS_DECISION", "CNT_PAYMENT", "DAYS_FIRST_DRAWING"),
                         "SK_ID_CURR", newest_first, k_max=5)
    tails = ranked.groupBy("SK_ID_CURR").agg(*[
        F.avg(F.when(F.col("rn") <= k, F.col(c))).cast("double").alias(n.format(k=k))
        for k in range(1, 6) for c, n in TAIL_COLUMNS])
    return main.join(tails, "SK_ID_CURR", "left")


def previous_features_recency(spark: SparkSession, source_dir: str) -> DataFrame:
    return to_long(recency_previous(read_table(spark, source_dir, "previous_application")), ["SK_ID_CURR"])


def classic_previous(prev: DataFrame, part: Part = fresh) -> DataFrame:
    """First-generation block: ratios, signed and decayed approval, 35
    statistics each for all, approved and refused applications, shares."""
    cats = string_columns(prev)
    vocab = fit_one_hot(prev, cats, part=part, part_name="previous_one_hot")
    p = sentinel_to_null(prev, {c: [365243] for c in NO_DATE})
    p = p.select("*", *approval_decay_columns())
    encoded, dummies = one_hot(p, vocab, null_indicator=True, keep_original=True)
    num = recipe_columns(CLASSIC_NUMERIC, "PREV_{col}_{STAT}")
    shares = [F.avg(c).alias(f"PREV_{c}_MEAN") for c in dummies]
    segments = {"APPROVED": F.col("NAME_CONTRACT_STATUS") == "Approved",
                "REFUSED": F.col("NAME_CONTRACT_STATUS") == "Refused"}
    seg = segment_columns(segments, CLASSIC_NUMERIC, "{segment}_{col}_{STAT}")
    return encoded.groupBy("SK_ID_CURR").agg(*num, *shares, *seg)


def previous_features_classic(spark: SparkSession, source_dir: str) -> DataFrame:
    return classic_previous(read_table(spark, source_dir, "previous_application"))
