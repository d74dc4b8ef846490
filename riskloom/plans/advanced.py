"""Imputation, column-grouping, representation and variant-comparison jobs
built on the iterative operators."""

from __future__ import annotations

import re

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import cluster, impute
from ..operators.autoencoder import encode, standardised_rows, train_autoencoder
from ..operators.clean import numeric_columns
from ..operators.correlation import correlated_pairs, correlated_subset, correlation_matrix
from ..operators.evaluate import roc_auc
from ..operators.joins import overlay_columns
from ..operators.model import FAST, assemble_features
from ..sources.tables import applications, read_table
from .application import BUILDING, EXT, SCORE_AND_BUILDING, feature_store
from .imputation import standardize
from .matrix import _stored_name, stored_matrix
from .training import _features, repeated_cv
from ..session import stored

PREDICTORS = ["AMT_INCOME_TOTAL", "AMT_CREDIT", "AMT_ANNUITY", "DAYS_BIRTH", "REGION_POPULATION_RELATIVE"]


def _unscale(df: DataFrame, fitted: dict, given: DataFrame) -> DataFrame:
    """Filled cells on the original scale; cells that ``given`` holds stay as they are."""
    filled = df.select(F.col("SK_ID_CURR").alias("_id"), *[
        (F.col(c) * F.lit(fitted[c][1] or 0.0) + F.lit(fitted[c][0])).alias(f"_{c}") for c in fitted])
    return given.join(filled, F.col("SK_ID_CURR") == F.col("_id")).select(
        *[F.coalesce(F.col(c).cast("double"), F.col(f"_{c}"), F.lit(fitted[c][0])).alias(c) if c in fitted else F.col(c) for c in given.columns])


def knn_impute(spark: SparkSession, source_dir: str, k: int = 65, block_rows: int = 2000) -> DataFrame:
    """Nearest-neighbour fill of the scores and building averages, computed
    on z-scores within random blocks and returned on the original scale."""
    apps = applications(spark, source_dir).select("SK_ID_CURR", *SCORE_AND_BUILDING)
    scaled, fitted = standardize(apps, SCORE_AND_BUILDING)
    filled = impute.knn_impute(scaled, "SK_ID_CURR", SCORE_AND_BUILDING, k=k, block_rows=block_rows)
    return _unscale(filled, fitted, apps)


def chained_impute(spark: SparkSession, source_dir: str, rounds: int = 5) -> DataFrame:
    cols = SCORE_AND_BUILDING + PREDICTORS
    apps = applications(spark, source_dir).select("SK_ID_CURR", *cols)
    return impute.chained_impute(apps, "SK_ID_CURR", cols, rounds=rounds).select("SK_ID_CURR", *SCORE_AND_BUILDING)


def predicted_class(apps: DataFrame) -> DataFrame:
    """Class for imputing apart: the label when known, else 1 when a
    logistic model on mean-filled scores rates the applicant at least the
    labelled default rate."""
    means = apps.agg(*[F.avg(c).alias(c) for c in EXT + PREDICTORS]).first().asDict()
    filled = apps.select("SK_ID_CURR", "TARGET", *[F.coalesce(F.col(c), F.lit(means[c])).alias(c) for c in EXT + PREDICTORS])
    vec = assemble_features(filled, EXT + PREDICTORS)
    labelled = vec.where(F.col("TARGET").isNotNull())
    rate = labelled.agg(F.avg("TARGET")).first()[0]
    model = LogisticRegression(labelCol="TARGET", featuresCol="features", maxIter=50, standardization=True).fit(labelled)
    scored = model.transform(vec.where(F.col("TARGET").isNull())).select(
        "SK_ID_CURR", (vector_to_array("probability")[1] >= F.lit(rate)).cast("int").alias("_class"))
    known = apps.where(F.col("TARGET").isNotNull()).select("SK_ID_CURR", F.col("TARGET").cast("int").alias("_class"))
    return known.unionByName(scored)


def classwise_impute(spark: SparkSession, source_dir: str, rounds: int = 5) -> DataFrame:
    """Chained imputation run apart for defaulters and non-defaulters;
    unlabelled applicants join the class predicted for them.  The label is
    used only to split the rows, never as a predictor."""
    cols = SCORE_AND_BUILDING + PREDICTORS
    apps = applications(spark, source_dir)
    classes = predicted_class(apps)
    data = apps.select("SK_ID_CURR", *cols).join(classes, "SK_ID_CURR")
    out = impute.chained_impute(data, "SK_ID_CURR", cols, rounds=rounds, groups=["_class"])
    return out.select("SK_ID_CURR", F.col("_class").alias("imputation_class"), *SCORE_AND_BUILDING)


def subset_impute(spark: SparkSession, source_dir: str, groups: list[list[str]] | None = None,
                  rounds: int = 5) -> DataFrame:
    """Standardise and impute each column group apart (chained regressions
    inside the group), undo the scaling and overlay the filled columns on
    the application rows, whose label is left as delivered."""
    groups = groups or [EXT, BUILDING]
    apps = applications(spark, source_dir)
    patch = apps.select("SK_ID_CURR")
    for cols in groups:
        scaled, fitted = standardize(apps.select("SK_ID_CURR", *cols), cols)
        filled = _unscale(impute.chained_impute(scaled, "SK_ID_CURR", cols, rounds=rounds), fitted, apps.select("SK_ID_CURR", *cols))
        patch = patch.join(filled, "SK_ID_CURR")
    return overlay_columns(apps, patch, "SK_ID_CURR")


def _numeric_app(apps: DataFrame) -> list[str]:
    return numeric_columns(apps, exclude=("SK_ID_CURR", "TARGET"))


def biscale_matrix(spark: SparkSession, source_dir: str, rounds: int = 10) -> DataFrame:
    apps = applications(spark, source_dir)
    cols = [c for c in _numeric_app(apps) if not c.startswith("FLAG_DOCUMENT_")]
    out, _ = impute.biscale(apps, "SK_ID_CURR", cols, rounds=rounds)
    return out


def lowrank_impute(spark: SparkSession, source_dir: str, rounds: int = 30) -> DataFrame:
    apps = applications(spark, source_dir)
    cols = [c for c in _numeric_app(apps) if not c.startswith("FLAG_DOCUMENT_")]
    return impute.lowrank_impute(apps, "SK_ID_CURR", cols, rounds=rounds)


def feature_kmodes(spark: SparkSession, source_dir: str, k: int = 4) -> DataFrame:
    apps = applications(spark, source_dir)
    return cluster.feature_kmodes(spark, apps, _numeric_app(apps), k=k)


def feature_pca_kmeans(spark: SparkSession, source_dir: str, components: int = 2, k: int = 4) -> DataFrame:
    apps = applications(spark, source_dir)
    return cluster.feature_pca_kmeans(spark, apps, _numeric_app(apps), components=components, k=k)


def row_clusters(spark: SparkSession, source_dir: str, k: int = 2) -> DataFrame:
    apps = applications(spark, source_dir)
    return cluster.row_clusters(apps, "SK_ID_CURR", _numeric_app(apps), k=k)


def normalised_name(name: str, prefixes: tuple[str, ...]) -> str:
    """Strip a known prefix, upper-case and sort the '_' tokens."""
    for p in prefixes:
        if name.startswith(p):
            name = name[len(p):]
            break
    return "_".join(sorted(t for t in name.upper().split("_") if t))


MATRIX_PREFIXES = ("bureau__", "previous_application__", "pos_cash__", "installments__", "credit_card__", "BURO_", "ACTIVE_", "CLOSED_", "PREV_", "APPROVED_", "REFUSED_", "POS_", "INSTAL_", "CC_")


def compare_feature_sets(spark: SparkSession, source_dir: str, compare_values: bool = True) -> DataFrame:
    """Match the columns of the first- and second-generation matrices by
    normalised name; matched pairs also get the share of applicants whose
    values differ at four decimals (missing counted as 0)."""
    a = stored_matrix(spark, source_dir, "classic")
    b = stored_matrix(spark, source_dir, "recency")
    columns = [[(normalised_name(c, MATRIX_PREFIXES), c) for c in m.columns if c not in ("SK_ID_CURR", "TARGET")] for m in (a, b)]
    named = [spark.createDataFrame(rows, f"normalised string, column_{x} string") for rows, x in zip(columns, "ab", strict=True)]
    # several columns may share a normalised name: each pair of them is a match
    names = named[0].join(named[1], "normalised", "full_outer")
    matched = [(x, y) for k, x in columns[0] for other, y in columns[1] if k == other]
    if not (compare_values and matched):
        return names.withColumn("differing_share", F.lit(None).cast("double"))
    joined = a.select("SK_ID_CURR", *[F.col(x).alias(f"a{i}") for i, (x, _) in enumerate(matched)]).join(
        b.select("SK_ID_CURR", *[F.col(y).alias(f"b{i}") for i, (_, y) in enumerate(matched)]), "SK_ID_CURR", "full_outer")
    diff = joined.agg(*[F.avg((F.round(F.coalesce(F.col(f"a{i}"), F.lit(0.0)), 4)
                               != F.round(F.coalesce(F.col(f"b{i}"), F.lit(0.0)), 4)).cast("double")).alias(f"d{i}")
                        for i in range(len(matched))]).first()
    shares = spark.createDataFrame([(x, y, float(diff[f"d{i}"])) for i, (x, y) in enumerate(matched)],
                                   "column_a string, column_b string, differing_share double")
    return names.join(shares, ["column_a", "column_b"], "left").select("normalised", "column_a", "column_b", "differing_share")


def autoencode_features(spark: SparkSession, source_dir: str, dims: tuple[int, ...] = (140, 70, 30),
                        epochs: int = 5) -> DataFrame:
    """Tied-weight autoencoder over the standardised matrix columns; a code
    of the last layer's width and the reconstruction error per applicant."""
    matrix = stored_matrix(spark, source_dir)
    cols = _features(matrix)
    rows = standardised_rows(matrix, "SK_ID_CURR", cols).transform(stored)
    params, _ = train_autoencoder(rows, len(cols), list(dims), epochs=epochs)
    return encode(rows, "SK_ID_CURR", params)


def variant_name(source_dir: str, k: int | str) -> str:
    """The stored name of this source's variant imputed from ``k`` neighbours."""
    return f"{_stored_name(source_dir, 'classic')}_knn_k{k}"


def knn_imputation_variant(spark: SparkSession, source_dir: str, k: int = 65, block_rows: int = 2000) -> DataFrame:
    """Pick the highly correlated columns, impute them by nearest neighbours
    in blocks on z-scores, overlay them on the stored matrix and store the
    result as the variant ``knn_k<k>``."""
    matrix = stored_matrix(spark, source_dir)
    train = read_table(spark, source_dir, "application_train")
    corr = correlation_matrix(train, numeric_columns(train, exclude=("SK_ID_CURR", "TARGET"))).transform(stored)
    kept = [r["feature"] for r in correlated_subset(corr, correlated_pairs(corr)).where("kept").collect()]
    cols = [c for c in kept if c in matrix.columns]
    store, name = feature_store(spark), variant_name(source_dir, k)
    if not cols:
        store.save(name, matrix)
        return store.load(name)
    scaled, fitted = standardize(matrix.select("SK_ID_CURR", *cols), cols)
    filled = _unscale(impute.knn_impute(scaled, "SK_ID_CURR", cols, k=k, block_rows=block_rows), fitted, matrix.select("SK_ID_CURR", *cols))
    variant = overlay_columns(matrix, filled, "SK_ID_CURR")
    store.save(name, variant)
    return store.load(name)


def compare_variants(spark: SparkSession, source_dir: str, runs: int = 3) -> DataFrame:
    """Repeated-CV AUC of the stored variants against the baseline matrix;
    a variant wins only when its mean beats the baseline's by one std."""
    baseline = stored_matrix(spark, source_dir)
    store = feature_store(spark)
    variants = {"baseline": baseline}
    for name in store.names():
        if re.fullmatch(re.escape(variant_name(source_dir, "")) + r"\d+", name):
            variants[name[name.rindex("knn_k"):]] = store.load(name)
    if len(variants) == 1:
        variants["knn_k65"] = knn_imputation_variant(spark, source_dir)
    rows = []
    for name, m in variants.items():
        labelled = m.where(F.col("TARGET").isNotNull())
        scores, _ = repeated_cv(labelled, _features(labelled), [300 + r for r in range(runs)], FAST)
        aucs = [r["auc"] for r in roc_auc(scores, ["run"], "TARGET", "score").collect()]
        rows.append((name, float(sum(aucs) / len(aucs)),
                     float((sum((a - sum(aucs) / len(aucs)) ** 2 for a in aucs) / len(aucs)) ** 0.5)))
    df = spark.createDataFrame(rows, "variant string, auc_mean double, auc_std double")
    base = [r for r in rows if r[0] == "baseline"][0]
    from pyspark.sql import Window
    # one row per variant: a tiny frame
    w = Window.orderBy(F.col("auc_mean").desc(), F.col("variant"))
    return df.select("variant", F.regexp_extract("variant", r"k(\d+)", 1).alias("k"), "auc_mean", "auc_std",
                     F.row_number().over(w).alias("rank"),
                     (F.col("auc_mean") > F.lit(base[1] + base[2])).alias("wins"))

