"""Arrears by day and features as of the decision, against SQL and worked examples."""

from __future__ import annotations

import pytest
from conftest import assert_frames_match, duck

from riskloom.plans import repayment
from riskloom.plans.reference import reference_sql

PAYMENTS = ("SK_ID_PREV long, SK_ID_CURR long, NUM_INSTALMENT_VERSION double, NUM_INSTALMENT_NUMBER int, "
            "DAYS_INSTALMENT double, DAYS_ENTRY_PAYMENT double, AMT_INSTALMENT double, AMT_PAYMENT double")


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
@pytest.mark.parametrize("name", ["loan_arrears_history", "decision_time_examples"])
def test_matches_sql(spark, request, folder, name):
    source = request.getfixturevalue(folder)
    result = duck(source).execute(reference_sql(name))
    assert_frames_match(getattr(repayment, name)(spark, source), result.fetchall(), [c[0] for c in result.description], ["SK_ID_PREV"])


def test_arrears_by_hand(spark):
    rows = [(1, 7, 1.0, 1, -30.0, -25.0, 100.0, 60.0),  # 100 owed for 5 days, then 40
            (1, 7, 1.0, 1, -30.0, -20.0, 100.0, 40.0),  # settled on day -20
            (1, 7, 1.0, 1, -30.0, -20.0, 100.0, 40.0),  # an exact repeat
            (1, 7, 1.0, 2, -3.0, None, 50.0, None),  # never paid: days -3 to 0
            (1, 7, 1.0, 3, 27.0, None, 50.0, None),  # not due yet
            (2, 7, 1.0, 1, 5.0, None, 10.0, None),
            (3, 7, 1.0, 1, -9.0, -12.0, 10.0, 10.0)]  # paid early
    got = {r["SK_ID_PREV"]: tuple(r)[1:] for r in repayment.loan_arrears(spark.createDataFrame(rows, PAYMENTS)).collect()}
    assert got == {1: (3, 100.0, 50.0, 14, 10), 2: (1, 0.0, 0.0, 0, 0), 3: (1, 0.0, 0.0, 0, 0)}
    assert repayment.loan_arrears(spark.createDataFrame([], PAYMENTS)).isEmpty()
