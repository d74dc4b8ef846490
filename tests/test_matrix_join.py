"""The wide join of the applicant matrix and the search for its constant columns."""

from __future__ import annotations

from riskloom.operators.joins import assemble, attach
from riskloom.plans.matrix import constant_columns, constant_in_matrix


def made_up(spark):
    """Rows made up for the test: ``late`` varies only on the last applicant, ``b_one`` is missing for one."""
    spine = spark.createDataFrame([(i, 1.0, 2.0 if i == 49 else 1.0) for i in range(50)], "SK_ID_CURR long, same double, late double")
    block = spark.createDataFrame([(i, 1.0, None) for i in range(1, 60)], "SK_ID_CURR long, b_one double, b_none double")
    whole = spark.createDataFrame([(i, 3.0) for i in range(60)], "SK_ID_CURR long, c_same double")
    return spine, [block, whole]


def test_constant_columns_are_found_without_reading_the_whole_matrix(spark):
    spine, blocks = made_up(spark)
    wide = assemble(spine, blocks, "SK_ID_CURR")
    cols = wide.columns[1:]
    found = constant_in_matrix(spine.coalesce(1), blocks, cols, first_rows=5)
    assert found == constant_columns(wide, cols) == ["same", "b_none", "c_same"]


def test_assembling_keeps_columns_rows_and_gaps(spark):
    spine, blocks = made_up(spark)
    wide = assemble(spine, [*blocks, spine.select("SK_ID_CURR")], "SK_ID_CURR")
    assert wide.columns == ["SK_ID_CURR", "same", "late", "b_one", "b_none", "c_same"]
    rows = {r["SK_ID_CURR"]: tuple(r)[1:] for r in wide.collect()}
    assert len(rows) == 50 and rows[0] == (1.0, 1.0, None, None, 3.0) and rows[49] == (1.0, 2.0, 1.0, None, 3.0)


def test_small_tables_are_attached_by_their_own_keys(spark):
    """Made-up rows; those without a key or a partner keep gaps."""
    rows = spark.createDataFrame([(1, "a", 5, 0.5), (2, None, 5, 1.5), (3, "b", 6, 2.5)], "id long, k string, l int, v double")
    one = spark.createDataFrame([("a", 10), ("z", 11)], "k string, by_k int")
    two = spark.createDataFrame([("a", 5, 20, 21), ("b", 6, 30, 31)], "k string, l int, by_both int, more int")
    out = attach(rows, [(one, ["k"]), (two, ["l", "k"])])
    assert out.columns == rows.join(one, ["k"], "left").join(two, ["l", "k"], "left").columns
    assert {r["id"]: (r["k"], r["l"], r["v"], r["by_k"], r["by_both"], r["more"]) for r in out.collect()} == {
        1: ("a", 5, 0.5, 10, 20, 21), 2: (None, 5, 1.5, None, None, None), 3: ("b", 6, 2.5, None, 30, 31)}
