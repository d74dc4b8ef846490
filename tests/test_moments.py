"""Moments of many columns at once, against Spark's aggregates of single columns."""

import math

import numpy as np
from pyspark.sql import functions as F

from riskloom.operators.autoencoder import encode, standardised_rows, train_autoencoder


def test_rows_are_standardised_and_packed_once(spark):
    df = spark.createDataFrame([(1, 1.0, 4.0, None), (2, 3.0, 4.0, None), (3, None, 4.0, None)], "k long, a double, constant double, empty double")
    rows = {r["k"]: np.frombuffer(r["x"]).round(6).tolist() for r in standardised_rows(df, "k", ["a", "constant", "empty"]).collect()}
    assert rows == {1: [-0.707107, 0, 0], 2: [0.707107, 0, 0], 3: [0, 0, 0]}


def test_autoencoder_learns_from_packed_rows(spark):
    df = spark.range(300).select("id", *[(F.sin(F.col("id") * (i % 2 + 1)) * (i + 1)).alias(f"c{i}") for i in range(8)])
    rows = standardised_rows(df, "id", df.columns[1:])
    params, losses = train_autoencoder(rows, 8, [4, 2], epochs=4, lr=0.01)
    codes = encode(rows, "id", params)
    assert losses[-1] < losses[0]
    assert codes.columns == ["id", "code_1", "code_2", "reconstruction_error"] and codes.count() == 300
