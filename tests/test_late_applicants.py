"""Rows of late applicants come from stored parts and their own histories alone."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from riskloom.plans import late
from riskloom.plans.bureau import recency_bureau
from riskloom.plans.installments import classic_installments
from riskloom.plans.matrix import late_rows, stored_matrix
from riskloom.sources.tables import applications, read_table


def values(df) -> dict:
    return {r["SK_ID_CURR"]: r.asDict() for r in df.collect()}


def close(a, b) -> bool:
    return (a is None) == (b is None) and (a is None or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9))


@pytest.fixture(scope="module")
def wide(spark, small_dir):
    fitted = late.fit_late_features(spark, small_dir)
    return late.late_features(spark, small_dir, read_table(spark, small_dir, "application_test"), fitted).cache()


def test_features_are_measured_against_labelled_applicants(spark, small_dir, wide):
    train, test = read_table(spark, small_dir, "application_train").toPandas(), read_table(spark, small_dir, "application_test").toPandas()
    got = values(wide)
    assert len(got) == len(test)
    train = train[train["CODE_GENDER"] != "XNA"]
    means = train.groupby(["NAME_EDUCATION_TYPE", "CODE_GENDER"])["AMT_CREDIT"].mean()
    name = "AMT_CREDIT_grouped_by_NAME_EDUCATION_TYPE_and_CODE_GENDER_with_mean_diff"
    whole = read_table(spark, small_dir, "application_train").toPandas().sort_values("SK_ID_CURR")["ORGANIZATION_TYPE"].drop_duplicates().tolist()
    for r in test.itertuples():
        mean = means.get((r.NAME_EDUCATION_TYPE, r.CODE_GENDER))
        assert close(got[r.SK_ID_CURR][name], None if mean is None else r.AMT_CREDIT - mean)
        assert got[r.SK_ID_CURR]["ORGANIZATION_TYPE"] == (whole.index(r.ORGANIZATION_TYPE) + 1 if r.ORGANIZATION_TYPE in whole else -1)


def test_history_features_are_those_of_the_whole_tables(spark, small_dir, wide):
    got = values(wide)
    for prefix, block in (("bureau__", recency_bureau(read_table(spark, small_dir, "bureau"))),
                          ("installments_payments__", classic_installments(read_table(spark, small_dir, "installments_payments")))):
        whole = values(block)
        for key, row in got.items():
            for name in block.columns[1:]:
                assert close(row[prefix + name], whole.get(key, {}).get(name)), (key, name)


def test_nobody_depends_on_who_else_arrives(spark, small_dir, wide):
    fitted = late.fit_late_features(spark, small_dir)
    some = read_table(spark, small_dir, "application_test").orderBy(F.desc("SK_ID_CURR")).limit(3)
    alone, together = values(late.late_features(spark, small_dir, some, fitted)), values(wide)
    assert len(alone) == 3
    for key, row in alone.items():
        assert all(close(row[c], together[key][c]) for c in row)


def test_late_matrix_rows_equal_the_batch_matrix(spark, small_dir):
    matrix = stored_matrix(spark, small_dir)
    features = [c for c in matrix.columns if c not in ("SK_ID_CURR", "TARGET")]
    some = applications(spark, small_dir).where("SK_ID_CURR % 7 = 0")
    # one more applicant, made up here, whom the matrix has never seen
    unknown = some.limit(1).withColumn("SK_ID_CURR", F.lit(999_999_999).cast("long")).withColumn("ORGANIZATION_TYPE", F.lit("Unheard of"))
    late_ones, batch = values(late_rows(spark, small_dir, some.union(unknown), features)), values(matrix)
    new = late_ones.pop(999_999_999)
    assert new["AMT_CREDIT"] is not None and new["NEW_INC_BY_ORG"] is None
    for key, row in late_ones.items():
        for c in features:
            assert close(row[c], batch[key][c]), (key, c)
