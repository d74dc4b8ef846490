"""Feature-store round trip and user-defined per-applicant features."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.groups import group_apply
from ..sources.tables import applications, read_table
from .application import application_row_features, feature_store, life_stage


def feature_store_roundtrip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Save the life-stage flags and the row features as named sets and list
    the store."""
    store = feature_store(spark)
    store.save("life_stage", life_stage(applications(spark, source_dir)))
    store.save("row_features", application_row_features(spark, source_dir))
    listing = store.listing()
    return listing.where(F.col("name").isin("life_stage", "row_features"))


def _payment_totals(pdf: pd.DataFrame) -> dict[str, float]:
    """Counts, lateness and shortfall of payment rows, missing values as 0."""
    days, paid, due, amount = (pdf[c].to_numpy("float64") for c in ("DAYS_INSTALMENT", "DAYS_ENTRY_PAYMENT", "AMT_INSTALMENT", "AMT_PAYMENT"))
    late, short = (np.where(np.isnan(x), 0.0, x) for x in (paid - days, due - amount))
    return {"n_payments": float(len(pdf)), "n_late": float((late > 0).sum()), "late_days_sum": float(late.clip(min=0).sum()),
            "late_days_max": float(late.max()), "short_sum": float(short.clip(min=0).sum())}


def payment_behaviour(pdf: pd.DataFrame) -> pd.DataFrame:
    """An example user function over one applicant's payment rows (pandas):
    counts, lateness and shortfall, as one partial feature row."""
    return pd.DataFrame({"SK_ID_CURR": [pdf["SK_ID_CURR"].iloc[0]], **_payment_totals(pdf), "n_loans": float(pdf["SK_ID_PREV"].nunique())})


PAYMENT_SCHEMA = ("SK_ID_CURR long, n_payments double, n_late double, late_days_sum double, late_days_max double, "
                  "short_sum double, n_loans double")


HISTORIES = {"n_payments": "installments_payments", "pos_rows": "pos_cash_balance", "card_rows": "credit_card_balance"}
HISTORY_COLUMNS = ["SK_ID_CURR", "SK_ID_PREV", "DAYS_INSTALMENT", "DAYS_ENTRY_PAYMENT", "AMT_INSTALMENT", "AMT_PAYMENT", "SK_DPD"]
HISTORY_COMBINERS = {"n_payments": "sum", "n_late": "sum", "late_days_sum": "sum", "late_days_max": "max", "short_sum": "sum",
                     "pos_rows": "sum", "card_rows": "sum", "months_past_due": "sum", "past_due_max": "max"}


def history_behaviour(pdf: pd.DataFrame) -> pd.DataFrame:
    """An example user function over all of an applicant's history rows; the
    column ``history`` names the table that a row comes from."""
    rows = {column: (pdf["history"] == table).to_numpy() for column, table in HISTORIES.items()}
    payments = rows["n_payments"]
    past_due = pdf["SK_DPD"].to_numpy("float64")
    past_due = past_due[~np.isnan(past_due)]
    out = dict.fromkeys(HISTORY_COMBINERS, np.nan) | (_payment_totals(pdf[payments]) if payments.any() else {})
    out |= {column: float(own.sum()) for column, own in rows.items()}
    out |= {"months_past_due": float((past_due > 0).sum()), "past_due_max": past_due.max() if len(past_due) else np.nan}
    return pd.DataFrame({"SK_ID_CURR": [pdf["SK_ID_CURR"].iloc[0]], **out})


def custom_group_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply a user function to each applicant's payment, POS and card rows.
    Partial rows from hash-split chunks of an applicant are combined with the
    declared combiners, so one applicant with very many rows is spread over tasks."""
    tables = {name: read_table(spark, source_dir, name) for name in HISTORIES.values()}
    rows = None
    for name, table in tables.items():
        own = table.select(*[c for c in HISTORY_COLUMNS if c in table.columns], F.lit(name).alias("history"))
        rows = own if rows is None else rows.unionByName(own, allowMissingColumns=True)
    schema = ", ".join(["SK_ID_CURR long", *[f"{c} double" for c in HISTORY_COMBINERS]])
    feats = group_apply(rows, "SK_ID_CURR", history_behaviour, schema, combine=HISTORY_COMBINERS)
    # loans per applicant are counted exactly, not combined from chunks
    loans = tables["installments_payments"].groupBy("SK_ID_CURR").agg(F.count_distinct("SK_ID_PREV").cast("double").alias("n_loans"))
    return feats.join(loans, "SK_ID_CURR", "left").withColumn("late_share", F.try_divide(F.col("n_late"), F.col("n_payments")))
