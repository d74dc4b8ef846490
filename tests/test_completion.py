"""Imputation from related columns and random completions: laws, known answers and quality on hidden cells."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest
from conftest import data_root

from riskloom.operators.completion import alike_columns, fit_joint_normal, fit_regressions, keyed_normals
from riskloom.plans import completion
from riskloom.plans.application import feature_store
from riskloom.sources.tables import applications


def test_clustered_imputation_keeps_its_laws_and_beats_means(spark):
    source = os.path.join(data_root(), "sf0.1")
    got = completion.clustered_imputation(spark, source).toPandas()
    apps = applications(spark, source).toPandas().set_index("SK_ID_CURR")
    assert got["cluster"].nunique() <= 4 and (got.groupby("feature")["cluster"].nunique() == 1).all()
    value, missing = (got.pivot(index="SK_ID_CURR", columns="feature", values=c).loc[apps.index] for c in ("value", "was_missing"))
    assert set(value.columns) == set(apps.select_dtypes("number").columns) - {"TARGET"}
    for c in value.columns:
        given = apps[c].astype("float64")
        assert (missing[c] == given.isna()).all() and (value[c] == given)[given.notna()].all() and value[c].notna().all()

    store = feature_store(spark)
    stored = store.load("clustered_imputation").toPandas().set_index("SK_ID_CURR").loc[apps.index]
    assert (stored["TARGET"].fillna(-1) == apps["TARGET"].fillna(-1)).all()
    errors = store.load("clustered_imputation_error").toPandas().set_index("feature")
    errors = errors[missing.any()[errors.index]]
    assert (errors["error"] <= 1.1 * errors["mean_error"]).mean() >= 0.5


def test_gaps_follow_the_nearest_columns(spark):
    x = np.random.default_rng(3).normal(size=600)
    rows = pd.DataFrame({"a": x, "b": 2 * x + 1, "alone": np.arange(600.0) ** 2, "flat": 5.0, "empty": np.nan})
    rows.loc[:99, "b"] = rows.loc[100:150, "alone"] = rows.loc[:9, "flat"] = np.nan
    cols = list(rows.columns)
    df = spark.createDataFrame(rows.astype(object).where(rows.notna(), None), ", ".join(f"{c} double" for c in cols))
    filled = fit_regressions(df, cols, np.array([0, 0, 1, 0, 0])).filled(rows.to_numpy())
    own = rows["b"].dropna()  # fills keep to the range of the column's own values
    assert np.allclose(filled[:100, 1], np.clip(2 * x[:100] + 1, own.min(), own.max()), atol=0.01)
    assert (filled[100:151, 2] == rows["alone"].median()).all() and (filled[:, 3] == 5).all() and np.isnan(filled[:, 4]).all()


def test_columns_with_equal_values_cluster(spark):
    rows = [(i, i if i % 9 else None, -i, -i, i % 2) for i in range(90)]
    df = spark.createDataFrame(rows, "a long, b long, c long, d long, e long")
    labels = alike_columns(df, df.columns, 3)
    assert labels[0] == labels[1] != labels[2] == labels[3] and len(set(labels)) == 3
    assert len(set(alike_columns(df.limit(0), df.columns, 3))) <= 3


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_completions_keep_the_spread_of_columns(spark, folder):
    source = os.path.join(data_root(), folder)
    got = completion.multiple_imputation(spark, source).toPandas()
    apps = applications(spark, source).toPandas()
    assert not got.duplicated(["feature", "completion"]).any() and set(got["completion"]) == {1, 2, 3, 4, 5}
    for name, rows in got.groupby("feature"):
        given = apps[name].astype("float64")
        assert (rows["n_missing"] == given.isna().sum()).all()
        if given.notna().all():
            assert np.allclose(rows["mean"], given.mean()) and np.allclose(rows["variance"], given.var())
        elif folder == "sf0.1":
            assert rows["variance"].between(0.8 * given.var(), 1.25 * given.var()).all(), name
        if given.notna().any():
            error = np.sqrt(rows["variance"].mean() / len(apps) + 1.2 * rows["mean"].var())
            assert np.allclose(rows["pooled_mean"], rows["mean"].mean()) and np.allclose(rows["pooled_error"], error)


def test_draws_depend_on_the_key_and_keep_correlations(spark):
    keys = np.arange(-5000, 5000)
    noise = keyed_normals(3, keys, 2)
    assert (keyed_normals(3, keys[::-1], 2)[::-1] == noise).all() and abs(noise.mean()) < 0.05 and abs(noise.std() - 1) < 0.05
    a = np.random.default_rng(5).normal(size=10_000)
    x = np.column_stack([a, 0.8 * a + 0.6 * noise[:, 0]])
    x[::2, 1] = np.nan
    df = spark.createDataFrame(pd.DataFrame(x, columns=["a", "b"]).astype(object).where(~np.isnan(x), None), "a double, b double")
    drawn = fit_joint_normal(df, ["a", "b"]).drawn(x, keys, 9)
    assert (drawn[1::2] == x[1::2]).all() and abs(np.corrcoef(drawn[::2].T)[0, 1] - 0.8) < 0.05
