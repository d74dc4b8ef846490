"""User functions see every history table of an applicant."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import functions as F

from riskloom.operators.groups import group_apply
from riskloom.plans.store_jobs import custom_group_features

# made-up rows: applicant 1 has all three histories, 2 only card months, 3 only early payments
PAYMENTS = [(1, 10, -30.0, -25.0, 100.0, 80.0), (1, 11, -60.0, -61.0, 50.0, 50.0), (3, 30, -10.0, -12.0, 5.0, 5.0)]
POS = [(1, 10, 0), (1, 10, 4)]
CARD = [(1, 12, 9), (2, 20, None), (2, 20, 3)]


def test_all_histories_reach_the_function(spark, tmp_path):
    spark.createDataFrame(PAYMENTS, "SK_ID_CURR long, SK_ID_PREV long, DAYS_INSTALMENT double, DAYS_ENTRY_PAYMENT double, "
                          "AMT_INSTALMENT double, AMT_PAYMENT double").write.parquet(f"{tmp_path}/installments_payments.parquet")
    for name, rows in (("pos_cash_balance", POS), ("credit_card_balance", CARD)):
        spark.createDataFrame(rows, "SK_ID_CURR long, SK_ID_PREV long, SK_DPD int").write.parquet(f"{tmp_path}/{name}.parquet")
    got = {r["SK_ID_CURR"]: r.asDict() for r in custom_group_features(spark, str(tmp_path)).collect()}
    assert got[1] == {"SK_ID_CURR": 1, "n_payments": 2.0, "n_late": 1.0, "late_days_sum": 5.0, "late_days_max": 5.0, "short_sum": 20.0,
                      "pos_rows": 2.0, "card_rows": 1.0, "months_past_due": 2.0, "past_due_max": 9.0, "n_loans": 2.0, "late_share": 0.5}
    assert (got[2]["n_payments"], got[2]["card_rows"], got[2]["past_due_max"], got[2]["n_loans"], got[2]["late_share"]) == (0.0, 2.0, 3.0, None, None)
    assert (got[3]["late_days_max"], got[3]["pos_rows"], got[3]["past_due_max"]) == (-2.0, 0.0, None)


def test_keys_share_batches_and_stay_apart(spark):
    """Made-up rows: small keys, one key longer than a batch and than a slice, and rows without a key."""
    def described(pdf: pd.DataFrame) -> pd.DataFrame:
        assert pdf["k"].nunique(dropna=False) == 1 and list(pdf.columns) == ["k", "x"] and pdf.index[0] == 0
        return pd.DataFrame({"k": [pdf["k"].iloc[0]], "n": [len(pdf)], "longest": [len(pdf)], "x": [pdf["x"].sum()]})

    rows = spark.range(60_000).select(F.when(F.col("id") < 30_000, F.lit(7)).when(F.col("id") % 10 > 0, F.col("id")).alias("k"), F.col("id").cast("double").alias("x"))
    found = group_apply(rows, "k", described, "k long, n long, longest long, x double", {"n": "sum", "longest": "max", "x": "sum"}, slice_rows=20_000)
    got = {r["k"]: (r["n"], r["longest"], r["x"]) for r in found.collect()}
    assert len(got) == 27_002 and got[None] == (3_000, 3_000, 134_985_000.0) and got[30_001] == (1, 1, 30_001.0)
    assert got[7][0] == 30_000 and got[7][1] < 20_000
    assert "MapInPandas" in found._jdf.queryExecution().toString()
