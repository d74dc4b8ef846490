"""Roll-ups and profiles against values worked out in pandas or by hand."""

import math

import numpy as np
import pandas as pd

from riskloom.operators.profile import distinct_counts, invariant_columns
from riskloom.plans.bureau import bureau_features_classic
from riskloom.plans.installments import recency_installments
from riskloom.plans.pos import pos_features_classic


def _close(got: pd.Series, expected: pd.Series):
    expected = expected.reindex(got.index)
    assert np.allclose(got.astype(float), expected.astype(float), rtol=1e-9, atol=1e-9, equal_nan=True)


def test_newest_installments_by_hand(spark):
    # made up for the test: payment i was due i * 10 days ago and came i days late
    rows = [(7 if i < 3 else 8, 1, 1.0, i, -10.0 * i, -10.0 * i + i, 50.0, 50.0 + i % 2) for i in range(1, 13)]
    ins = spark.createDataFrame(rows, "SK_ID_PREV long, SK_ID_CURR long, NUM_INSTALMENT_VERSION double, NUM_INSTALMENT_NUMBER int, "
                                      "DAYS_INSTALMENT double, DAYS_ENTRY_PAYMENT double, AMT_INSTALMENT double, AMT_PAYMENT double")
    got = recency_installments(ins).first().asDict()
    late = "installment_paid_late_in_days"
    assert got[f"last_5_{late}_mean"] == 3.0 and got[f"last_10_{late}_max"] == 10.0 and got[f"last_1_{late}_sum"] == 1.0
    assert got[f"all_installment_{late}_median"] == 6.5 and got[f"all_installment_{late}_iqr"] == 5.5
    assert math.isclose(got[f"last_5by20_fraction_{late}_mean"], 3.0 / 6.5)
    assert math.isclose(got[f"10_period_trend_{late}"], 1.0)
    assert got[f"last_loan_{late}_sum"] == 3.0 and got["last_loan_installment_paid_late_count"] == 2
    assert got["last_5_installment_paid_over_mean"] == 0.6


def test_classic_bureau_by_pandas(spark, small_dir):
    got = bureau_features_classic(spark, small_dir).toPandas().set_index("SK_ID_CURR")
    bureau = pd.read_parquet(f"{small_dir}/bureau.parquet")
    months = pd.read_parquet(f"{small_dir}/bureau_balance.parquet").groupby("SK_ID_BUREAU").size()
    bureau["months"] = bureau["SK_ID_BUREAU"].map(months)
    by, active = bureau.groupby("SK_ID_CURR"), bureau[bureau["CREDIT_ACTIVE"] == "Active"].groupby("SK_ID_CURR")
    assert set(got.index) == set(bureau["SK_ID_CURR"])
    _close(got["BURO_DAYS_CREDIT_MEAN"], by["DAYS_CREDIT"].mean())
    _close(got["BURO_DAYS_CREDIT_VAR"], by["DAYS_CREDIT"].var())
    _close(got["BURO_MONTHS_BALANCE_SIZE_MEAN"], by["months"].mean())
    _close(got["BURO_CREDIT_ACTIVE_Active_MEAN"], by["CREDIT_ACTIVE"].agg(lambda s: (s == "Active").mean()))
    _close(got["ACTIVE_AMT_CREDIT_SUM_MAX"], active["AMT_CREDIT_SUM"].max())


def test_classic_pos_by_pandas(spark, small_dir):
    got = pos_features_classic(spark, small_dir).toPandas().set_index("SK_ID_CURR")
    pos = pd.read_parquet(f"{small_dir}/pos_cash_balance.parquet")
    by = pos.groupby("SK_ID_CURR")
    assert set(got.index) == set(pos["SK_ID_CURR"])
    _close(got["POS_COUNT"], by.size())
    _close(got["POS_SK_DPD_MEAN"], by["SK_DPD"].mean())
    _close(got["POS_MONTHS_BALANCE_MAX"], by["MONTHS_BALANCE"].max())
    _close(got["POS_NAME_CONTRACT_STATUS_Active_MEAN"], by["NAME_CONTRACT_STATUS"].agg(lambda s: (s == "Active").mean()))


def test_distinct_values_of_odd_columns(spark):
    df = spark.createDataFrame([(0.0, "a", None, 1), (-0.0, "a", None, 1), (float("nan"), None, None, 1), (float("nan"), "a", None, 1)],
                               "x double, s string, none int, one int")
    assert {r[0]: tuple(r)[1:] for r in distinct_counts(df, df.columns).collect()} == {
        "x": (2, 0, 4), "s": (1, 1, 4), "none": (0, 4, 4), "one": (1, 0, 4)}
    assert {tuple(r) for r in invariant_columns(df, df.columns).collect()} == {("none", 0), ("one", 1)}
    assert {tuple(r) for r in invariant_columns(df.limit(0), ["s"]).collect()} == {("s", 0)}
