"""Jobs over all history tables against SQL and pandas."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from conftest import assert_frames_match, duck
from pyspark.sql import functions as F

from riskloom.plans import encoding, history
from riskloom.plans.reference import reference_sql


def close(a, b) -> bool:
    a, b = (None if x is None or x != x else x for x in (a, b))
    return (a is None) == (b is None) and (a is None or math.isclose(a, b, rel_tol=1e-7, abs_tol=1e-9))


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_link_audit_matches_sql(spark, request, folder):
    source = request.getfixturevalue(folder)
    result = duck(source).execute(reference_sql("history_link_audit"))
    assert_frames_match(history.history_link_audit(spark, source), result.fetchall(), [c[0] for c in result.description], ["child_table", "parent_table"])


def test_conflicting_and_orphaned_rows_are_told_apart(spark):
    parent = spark.createDataFrame([(1, 10), (2, 20)], "SK_ID_PREV long, SK_ID_CURR long")
    child = spark.createDataFrame([(1, 10), (1, 99), (3, 10), (None, 10)], "SK_ID_PREV long, SK_ID_CURR long")
    got = history.link_problems(child, parent, "SK_ID_PREV").collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, [(1, 99, "owner"), (3, 10, "orphan"), (None, 10, "orphan")]))


def test_all_column_statistics_equal_those_of_0_1_columns(spark):
    # made-up rows: values that differ in case and spaces, nulls, an applicant with one row
    rows = [(1, 1.0, "a"), (1, None, "A"), (1, 4.0, None), (1, 4.0, "a"), (2, None, "a "), (3, 2.0, None), (3, 2.0, "a")]
    got = {(r["SK_ID_CURR"], r["column_name"], r["category"]): r for r in history.all_column_statistics(
        spark.createDataFrame(rows, "SK_ID_CURR long, amount double, status string")).collect()}
    frame = pd.DataFrame(rows, columns=["id", "amount", "status"])
    for key, own in frame.groupby("id"):
        measures = {("amount", None): own["amount"]} | {("status", v): (own["status"] == v).astype(float) for v in ("a", "A", "a ")} | {("status", None): own["status"].isna().astype(float)}
        for (column, category), x in measures.items():
            r = got.pop((key, column, category))
            assert all(close(r[s], v) for s, v in zip(history.STATISTICS, (x.min(), x.max(), x.mean(), x.sum(), x.var()), strict=True)), (key, column, category)
    assert not got


def test_every_history_column_is_covered(spark, small_dir):
    out = history.all_column_history_statistics(spark, small_dir).cache()
    for table in history.HISTORIES:
        own = out.where(F.col("source") == table)
        assert own.count() == own.select("SK_ID_CURR").distinct().count() * own.select("column_name", "category").distinct().count()
    means = out.join(out.where("category IS NOT NULL").select("source", "column_name").distinct(), ["source", "column_name"]).groupBy("source", "SK_ID_CURR", "column_name").agg(F.sum("mean").alias("m"))
    assert means.where("abs(m - 1) > 1e-9").isEmpty()


def test_segment_ratios_match_pandas(spark, small_dir):
    got = {(r["SK_ID_CURR"], r["feature"]): r["value"] for r in history.segment_ratio_features(spark, small_dir).collect()}
    assert len({f for _, f in got}) == 62
    credits, loans = (pd.read_parquet(f"{small_dir}/{t}.parquet") for t in ("bureau", "previous_application"))
    for frame, column, segments, source, name, stat in (
            (credits, "CREDIT_ACTIVE", ("Active", "Closed"), "AMT_CREDIT_SUM", "NEW_RATIO_BURO_AMT_CREDIT_SUM_SUM", "sum"),
            (credits, "CREDIT_ACTIVE", ("Active", "Closed"), "DAYS_CREDIT", "NEW_RATIO_BURO_DAYS_CREDIT_VAR", "var"),
            (loans, "NAME_CONTRACT_STATUS", ("Approved", "Refused"), "AMT_CREDIT", "NEW_RATIO_PREV_AMT_CREDIT_MEAN", "mean")):
        over, under = (frame[frame[column] == s].groupby("SK_ID_CURR")[source].agg(stat) for s in segments)
        for key in frame["SK_ID_CURR"].unique():
            a, b = over.get(key, np.nan), under.get(key, np.nan)
            assert close(got[key, name], None if b == 0 else a / b), (key, name)


def test_indicator_report_counts_ones_beside_nulls(spark):
    coded = spark.createDataFrame([(1,), (1,), (-1,), (-1,), (-1,), (0,)], "flag_01encoded int")
    assert encoding._indicator_report("t", coded, ["flag_01encoded"], {"flag_01encoded": "flag"}).first()["n_ones"] == 2
