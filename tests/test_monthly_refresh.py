"""Stored features renewed by deliveries, against a rebuild of everything."""

from __future__ import annotations

import math

import pytest

from riskloom.operators.aggregate import to_long
from riskloom.plans import refresh
from riskloom.sources.tables import read_table


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_refresh_equals_a_full_rebuild(spark, request, folder):
    source = request.getfixturevalue(folder)
    got = {(r["source"], r["SK_ID_CURR"], r["feature"]): r for r in refresh.monthly_feature_refresh(spark, source).collect()}
    n = 0
    for table, features in refresh.MONTHLY.items():
        balances = read_table(spark, source, table)
        new = {r[0] for r in balances.where("MONTHS_BALANCE >= 0").select("SK_ID_CURR").collect()}
        for r in to_long(features(balances), ["SK_ID_CURR"]).collect():
            row, n = got[table, r["SK_ID_CURR"], r["feature"]], n + 1
            assert row["refreshed"] == (r["SK_ID_CURR"] in new)
            a, b = row["value"], r["value"]
            assert a == b or math.isclose(a, b, rel_tol=1e-7, abs_tol=1e-9) or (a != a and b != b), (table, r, row)
    assert len(got) == n
