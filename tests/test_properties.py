"""Checks for jobs whose result is random, approximate or learned: laws,
brute-force recomputation and invariants."""

import math
import statistics

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from riskloom.functions.normal import erfinv, normal_quantile
from riskloom.operators.quantiles import exact_quantiles
from riskloom.operators.ranking import global_rank, prefix_sums
from riskloom.plans import advanced, application, explore


def test_normal_quantile_matches_python(spark):
    ps = [1e-12, 1e-6, 0.001, 0.02, 0.3, 0.5, 0.7, 0.975, 0.999999]
    df = spark.createDataFrame([(p,) for p in ps], "p double")
    got = [r[0] for r in df.select(normal_quantile(F.col("p"))).collect()]
    for p, g in zip(ps, got):
        assert math.isclose(g, statistics.NormalDist().inv_cdf(p), rel_tol=1e-9, abs_tol=1e-12)


def test_rank_gauss_four_values(spark):
    # made-up applicants and incomes for the test
    df = spark.createDataFrame([(1, 10.0), (2, 30.0), (3, 20.0), (4, 40.0), (5, None)], "SK_ID_CURR long, x double")
    out = {r[0]: r[1] for r in application.rank_gauss(df, "x", "SK_ID_CURR").select("SK_ID_CURR", "rank_gauss").collect()}
    assert out[5] is None
    expect = {1: -0.813420, 3: -0.225312, 2: 0.225312, 4: 0.813420}
    for k, v in expect.items():
        assert abs(out[k] - v) < 1e-6


def test_erfinv_symmetry(spark):
    df = spark.createDataFrame([(-0.5,), (0.5,)], "y double")
    a, b = [r[0] for r in df.select(erfinv(F.col("y"))).collect()]
    assert abs(a + b) < 1e-15 and abs(b - 0.4769362762044699) < 1e-12


def test_exact_quantiles_with_ties_and_null_keys(spark):
    # made-up grouped values for the test: most of group a repeats one value
    rng = np.random.default_rng(1)
    vals = rng.normal(size=5000).round(3)
    vals[:2000] = 0.5
    vals[2600:2603] = np.nan
    pdf = pd.DataFrame({"g": ["a"] * 2500 + ["b"] * 2400 + [None] * 100, "v": vals})
    rows = [(g, None if math.isnan(v) else float(v)) for g, v in zip(pdf["g"], pdf["v"])] + [("empty", None)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(7)
    got = {r["g"]: (r["m0"], r["m1"], r["m2"]) for r in exact_quantiles(df, ["g"], "v", [0.1, 0.5, 0.99], out="m{i}").collect()}
    assert set(got) == {"a", "b"}
    for g in got:
        sub = pdf[pdf["g"] == g]["v"].dropna()
        assert np.allclose(got[g], np.quantile(sub, [0.1, 0.5, 0.99]), atol=1e-12)
    whole = exact_quantiles(df, [], "v", [0.5], out="m").first()["m"]
    assert math.isclose(whole, float(np.median(pdf["v"].dropna())), abs_tol=1e-12)


def test_global_rank_and_prefix_sums(spark):
    rng = np.random.default_rng(2)
    pdf = pd.DataFrame({"g": rng.integers(0, 3, 300), "o": rng.permutation(300), "v": rng.integers(0, 5, 300)})
    df = spark.createDataFrame(pdf)
    ranked = global_rank(df, [F.col("o").asc()]).toPandas()
    assert sorted(ranked["_rank"]) == list(range(300))
    assert (ranked.sort_values("o")["_rank"].to_numpy() == np.arange(300)).all()
    sums = prefix_sums(df, ["g"], ["o"], ["v"]).toPandas().sort_values(["g", "o"])
    expect = sums.groupby("g")["v"].cumsum() - sums["v"]
    assert (sums["v_before"].to_numpy() == expect.to_numpy()).all()


def test_sample_and_folds(spark, sf_dir):
    train = pd.read_parquet(f"{sf_dir}/application_train.parquet")
    s1 = explore.sample_applicants(spark, sf_dir, n=100, seed=5).toPandas()
    s2 = explore.sample_applicants(spark, sf_dir, n=100, seed=5).toPandas()
    s3 = explore.sample_applicants(spark, sf_dir, n=100, seed=6).toPandas()
    assert len(s1) == 100 and s1["SK_ID_CURR"].is_unique
    assert set(s1["SK_ID_CURR"]) == set(s2["SK_ID_CURR"]) != set(s3["SK_ID_CURR"])
    assert len(explore.sample_applicants(spark, sf_dir).toPandas()) == min(20000, len(train))
    folds = explore.assign_folds(spark, sf_dir).toPandas().merge(train[["SK_ID_CURR", "TARGET"]])
    assert len(folds) == len(train) and set(folds["fold"]) == set(range(5))
    for _, sub in folds.groupby("TARGET"):
        sizes = sub["fold"].value_counts()
        assert sizes.max() - sizes.min() <= 1


def test_approximations_within_bounds(spark, sf_dir):
    prof = explore.approx_distinct_profile(spark, sf_dir).toPandas()
    for table, sub in prof.groupby("table_name"):
        pdf = pd.read_parquet(f"{sf_dir}/{table}.parquet")
        for _, r in sub.iterrows():
            exact = pdf[r["column_name"]].dropna().nunique()
            if exact < 100:
                assert r["approx_distinct"] == exact
            else:
                assert abs(r["approx_distinct"] - exact) <= 0.05 * exact
    q = explore.approx_payment_quantiles(spark, sf_dir).toPandas()
    ins = pd.read_parquet(f"{sf_dir}/installments_payments.parquet")
    for _, r in q.iterrows():
        v = ins[r["column_name"]].dropna().sort_values().to_numpy()
        lo, hi = np.searchsorted(v, r["value"], "left"), np.searchsorted(v, r["value"], "right")
        assert lo <= r["q"] * len(v) + 0.001 * len(v) + 1 and hi >= r["q"] * len(v) - 0.001 * len(v) - 1
    med = explore.approx_peer_medians(spark, sf_dir).toPandas()
    apps = pd.concat([pd.read_parquet(f"{sf_dir}/application_train.parquet"),
                      pd.read_parquet(f"{sf_dir}/application_test.parquet")])
    for org, sub in apps[apps["ORGANIZATION_TYPE"].notna() & (apps["ORGANIZATION_TYPE"] != "XNA")].groupby("ORGANIZATION_TYPE"):
        v = np.sort(sub["AMT_INCOME_TOTAL"].to_numpy())
        got = med.loc[med["ORGANIZATION_TYPE"] == org, "income_org_median"].unique()
        assert len(got) == 1
        ranks = np.where(v == got[0])[0] + 1
        assert any(abs(r - len(v) / 2) <= 0.01 * len(v) + 1 for r in ranks)


def test_imputers_keep_observed_cells(spark, sf_dir):
    apps = pd.concat([pd.read_parquet(f"{sf_dir}/application_train.parquet"),
                      pd.read_parquet(f"{sf_dir}/application_test.parquet")]).set_index("SK_ID_CURR")
    for job in (advanced.knn_impute, advanced.chained_impute):
        out = job(spark, sf_dir).toPandas().set_index("SK_ID_CURR")
        assert len(out) == len(apps)
        for c in application.SCORE_AND_BUILDING:
            src = apps.loc[out.index, c]
            keep = src.notna()
            assert np.allclose(out.loc[keep, c], src[keep], rtol=1e-9, atol=1e-9)
            assert out[c].notna().all()


def test_sliced_keys_give_the_same_features(spark, sf_dir):
    from riskloom.operators.groups import group_apply
    from riskloom.plans.store_jobs import PAYMENT_SCHEMA, payment_behaviour
    from riskloom.sources.tables import read_table

    ins = read_table(spark, sf_dir, "installments_payments")
    comb = {"n_payments": "sum", "n_late": "sum", "late_days_sum": "sum", "late_days_max": "max", "short_sum": "sum"}
    x = group_apply(ins, "SK_ID_CURR", payment_behaviour, PAYMENT_SCHEMA, combine=comb, slice_rows=100).toPandas()
    y = group_apply(ins, "SK_ID_CURR", payment_behaviour, PAYMENT_SCHEMA, combine=comb).toPandas()
    m = x.merge(y, on="SK_ID_CURR", suffixes=("", "_p"))
    assert len(m) == len(x) == len(y)
    for c in comb:
        assert np.allclose(m[c], m[c + "_p"], rtol=1e-12, atol=1e-9)


def test_newest_rows_keep_null_keys(spark):
    from riskloom.operators.history import rank_newest
    df = spark.range(50).selectExpr("if(id % 5 = 0, null, id % 3) AS k", "id")
    got = rank_newest(df, "k", [F.desc("id")], k_max=2).collect()
    assert sorted(r["id"] for r in got if r["k"] is None) == [40, 45] and len(got) == 8


def test_rowwise_band_and_decay(spark):
    from riskloom.operators.rowwise import band_flags, rule_flags, time_decay
    # made-up day offsets and values for the test
    df = spark.createDataFrame([(-7500, 4.0), (-18250, None), (0, 1.0)], "d int, v double")
    out = df.select(*band_flags("d", {"b20_25": (20, 25, False, True), "a50": (50, None, True, False)}, scale=-365.0),
                    time_decay(F.col("v"), F.col("d")).alias("td"),
                    *rule_flags({"old": F.col("d") < -10000, "has_v": F.col("v") > 0})).collect()
    assert [r["b20_25"] for r in out] == [1.0, 0.0, 0.0]
    assert [r["a50"] for r in out] == [0.0, 1.0, 0.0]
    assert abs(out[0]["td"] - 4.0 / 7500 ** 2) < 1e-18 and out[1]["td"] is None and out[2]["td"] is None
    assert [r["old"] for r in out] == [0, 1, 0] and [r["has_v"] for r in out] == [1, 0, 1]
