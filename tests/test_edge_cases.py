"""Odd inputs of single operators, on a few made-up rows."""

from __future__ import annotations

import pytest
from riskloom.operators.peers import peer_stats
from riskloom.plans.matrix import constant_columns
from riskloom.sources import ingest
from riskloom.sources.csv import csv_scan
from riskloom.sources.sinks import write_csv


def test_csv_keeps_spaces_line_breaks_and_empty_texts(spark, tmp_path):
    rows = [(1, " a "), (2, ""), (3, None), (4, "two\nlines"), (5, 'a "quote", and more'), (None, "x")]
    df = spark.createDataFrame(rows, "id long, text string")
    path = write_csv(df, f"{tmp_path}/out", int_cols=(), null_value="\\N")
    got = csv_scan(spark, path, df.schema, null_value="\\N").collect()
    assert sorted(map(tuple, got), key=str) == sorted(rows, key=str)


@pytest.mark.parametrize("value, fits", [("7", True), ("7.5", False), ("'8'", True), ("'no number'", False), ("7.0D", True), ("7.5D", False)])
def test_ingest_checks_values_of_another_type(spark, tmp_path, value, fits):
    cols = [f"{value if f.name == 'MONTHS_BALANCE' else f'CAST(1 AS {f.dataType.simpleString()})'} AS {f.name}"
            for f in ingest.schema_of("bureau_balance").fields]
    spark.range(2).selectExpr(*cols).write.parquet(f"{tmp_path}/bureau_balance.parquet")
    if fits:
        assert ingest.typed(spark, str(tmp_path), "bureau_balance").schema["MONTHS_BALANCE"].dataType.simpleString() == "int"
    else:
        with pytest.raises(ingest.ValidationError, match="MONTHS_BALANCE"):
            ingest.typed(spark, str(tmp_path), "bureau_balance")


def test_only_columns_without_information_are_constant(spark):
    df = spark.createDataFrame([(1, 5, None, 1), (2, 5, None, None)], "id int, same int, none int, some int")
    assert constant_columns(df, ["id", "same", "none", "some"]) == ["same", "none"]


def test_peer_medians_ignore_incomplete_keys(spark):
    rows = [("a", "x", 1.0), ("a", "x", 4.0), ("a", None, 9.0), ("b", "x", 2.0), (None, "x", 7.0)]
    df = spark.createDataFrame(rows, "k string, l string, v double")
    out = peer_stats(df, [(["k"], [("v", "median")]), (["k", "l"], [("v", "median")])], name=lambda col, keys, s: "by_" + "_".join(keys))
    assert {r["v"]: (r["by_k"], r["by_k_l"]) for r in out.collect()} == {
        1.0: (4.0, 2.5), 4.0: (4.0, 2.5), 9.0: (4.0, None), 2.0: (2.0, 2.0), 7.0: (None, None)}
