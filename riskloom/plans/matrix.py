"""Feature-matrix assembly: the applicant spine joined with every
per-applicant block, written once to the feature store.

Every block is an aggregate keyed by SK_ID_CURR, so all joins are on one
key; Spark shuffles each side once and the joins reuse that partitioning.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from ..operators.clean import string_columns
from ..operators.encode import apply_codes, fit_first_appearance
from ..operators.joins import assemble, prefix_columns
from ..sources.fitted import FittedParts, Part, fresh
from ..sources.tables import applications, read_table
from . import bureau, card, installments, pos, previous
from ..operators.clean import sentinel_to_null
from .application import RECENCY_SENTINELS, auto_log, classic_application, feature_store, life_stage, recency_application
from ..session import stored, work_dir

GENERATIONS = ("classic", "recency", "raw")


def histories_of(spark: SparkSession, source_dir: str, apps: DataFrame | None = None) -> Callable[[str], DataFrame]:
    """Reads history tables, whole or only the rows of the applicants in ``apps``."""
    def table(name: str) -> DataFrame:
        rows = read_table(spark, source_dir, name)
        if apps is None:
            return rows
        if name == "bureau_balance":
            return rows.join(table("bureau").select("SK_ID_BUREAU"), "SK_ID_BUREAU", "left_semi")
        return rows.join(apps.select("SK_ID_CURR"), "SK_ID_CURR", "left_semi")
    return table


def blocks(apps: DataFrame, t: Callable[[str], DataFrame], generation: str, part: Part = fresh) -> tuple[DataFrame, list[DataFrame]]:
    """The applicants' own block and their history blocks; ``t`` reads a history table."""
    if generation == "classic":
        spine = classic_application(apps, part=part)
        parts = [bureau.classic_bureau(t("bureau"), t("bureau_balance"), part), previous.classic_previous(t("previous_application"), part),
                 pos.classic_pos(t("pos_cash_balance"), part), installments.classic_installments(t("installments_payments")),
                 card.classic_card(t("credit_card_balance"))]
        return spine, parts
    if generation not in GENERATIONS:
        raise ValueError(generation)
    # the raw generation has no hand-made applicant features: cleaned application
    # columns plus the second-generation history blocks, as input for correlation studies
    spine = recency_application(apps, part) if generation == "recency" else sentinel_to_null(apps, RECENCY_SENTINELS)
    # second-generation blocks share statistic names, so each is prefixed by its table
    named = [("bureau__", bureau.recency_bureau(t("bureau"))),
             ("previous_application__", previous.recency_previous(t("previous_application"))),
             ("pos_cash__", pos.recency_pos(t("pos_cash_balance"))),
             ("installments__", installments.recency_installments(t("installments_payments"))),
             ("credit_card__", card.recency_card(t("credit_card_balance")))]
    return spine, [prefix_columns(block, prefix, keep=["SK_ID_CURR"]) for prefix, block in named]


def constant_columns(df: DataFrame, cols: list[str]) -> list[str]:
    """Columns that are null throughout, or hold one value and no null."""
    row = df.agg(F.count(F.lit(1)).alias("n"), *[f(c).alias(f"{k}{i}") for i, c in enumerate(cols)
                                                 for k, f in (("mn", F.min), ("mx", F.max), ("n", F.count))]).first()
    return [c for i, c in enumerate(cols) if row[f"n{i}"] == 0 or (row[f"n{i}"] == row["n"] and row[f"mn{i}"] == row[f"mx{i}"])]


def constant_in_matrix(spine: DataFrame, blocks: list[DataFrame], cols: list[str], first_rows: int = 1_000) -> list[str]:
    """The :func:`constant_columns` of the assembled matrix.  Most columns already vary among a
    few applicants; only the others are joined and read in full."""
    few = spine.limit(first_rows).transform(stored)
    known = F.broadcast(few.select("SK_ID_CURR").distinct())
    sample = assemble(few, [b.join(known, "SK_ID_CURR", "left_semi") for b in blocks], "SK_ID_CURR").transform(stored)
    open_ = set(constant_columns(sample, cols))
    if not open_:
        return []
    narrow = [side.select("SK_ID_CURR", *[c for c in side.columns if c in open_]) for side in (spine, *blocks)]
    joined = assemble(narrow[0], [b for b in narrow[1:] if len(b.columns) > 1], "SK_ID_CURR").transform(stored)
    return constant_columns(joined, [c for c in cols if c in open_])


def _encoded(wide: DataFrame, part: Part) -> DataFrame:
    """String columns as codes, numbered from 1 by first appearance."""
    cats = string_columns(wide)
    if not cats:
        return wide
    vocab = part("codes", lambda: fit_first_appearance(wide, cats, order="SK_ID_CURR", start=1))
    return apply_codes(wide, vocab, cats, null_code=0, unseen_code=-1)


def build_matrix(spark: SparkSession, source_dir: str, generation: str = "classic",
                 drop: tuple[str, ...] = ()) -> DataFrame:
    """Spine + blocks, listed columns dropped, strings ordinal-encoded and
    constant columns dropped.  What is fitted on the way is stored for :func:`late_rows`."""
    fitted = FittedParts(spark, work_dir(spark, "fitted"))
    spine, parts = blocks(applications(spark, source_dir), histories_of(spark, source_dir), generation, fitted)
    # each block is stored once: it is read for the constant columns and for the wide join.
    # Only the applicants' own columns hold strings, so they are encoded before the join widens the rows
    spine = _encoded(spine.drop(*drop), fitted).transform(stored)
    parts = [p.drop(*drop).transform(stored) for p in parts]
    features = [f.name for side in (spine, *parts) for f in side.schema.fields if f.name not in ("SK_ID_CURR", "TARGET")
                and isinstance(f.dataType, (NumericType, StringType))]
    const = set(constant_in_matrix(spine, parts, features))
    fitted.publish(_stored_name(source_dir, generation))
    # columns are chosen before the join, so that nothing unused travels through it
    kept = [side.select("SK_ID_CURR", *[c for c in ("TARGET",) if c in side.columns],
                        *[F.col(c).cast("double").alias(c) for c in side.columns if c in features and c not in const]) for side in (spine, *parts)]
    return assemble(kept[0], kept[1:], "SK_ID_CURR")


def late_rows(spark: SparkSession, source_dir: str, apps: DataFrame, features: list[str], generation: str = "classic") -> DataFrame:
    """Matrix rows of applicants who need not have been there when the matrix was built.

    ``apps`` has the columns of the application tables.  Statistics, codes and categories
    come from the stored fit of this source's matrix, histories from the applicants' own rows."""
    fitted = FittedParts.load(spark, work_dir(spark, "fitted"), _stored_name(source_dir, generation))
    apps = apps.transform(stored)
    spine, parts = blocks(apps, histories_of(spark, source_dir, apps), generation, fitted)
    wide = assemble(_encoded(spine, fitted).transform(stored), [p.transform(stored) for p in parts], "SK_ID_CURR")
    return wide.select("SK_ID_CURR", *[F.col(c).cast("double").alias(c) for c in features])


def matrix_name(generation: str) -> str:
    return f"matrix_{generation}"


def stored_matrix(spark: SparkSession, source_dir: str, generation: str = "classic") -> DataFrame:
    """The stored matrix of this source and generation, built if missing."""
    store = feature_store(spark)
    name = _stored_name(source_dir, generation)
    try:
        return store.load(name)
    except KeyError:
        store.save(name, build_matrix(spark, source_dir, generation))
        return store.load(name)


def _stored_name(source_dir: str, generation: str) -> str:
    import hashlib
    return f"{matrix_name(generation)}_{hashlib.sha1(source_dir.rstrip('/').encode()).hexdigest()[:12]}"


def feature_matrix_assembly(spark: SparkSession, source_dir: str, generation: str = "classic") -> DataFrame:
    """Assemble the matrix (one row per applicant) and store it as a new
    version of this source's matrix in the feature store."""
    store = feature_store(spark)
    name = _stored_name(source_dir, generation)
    store.save(name, build_matrix(spark, source_dir, generation))
    return store.load(name)


SUPERSEDED = ("DAYS_BIRTH", "DAYS_EMPLOYED")


def augmented_feature_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stored matrix without superseded raw columns, with the life-stage
    flags joined and the automatic log applied."""
    base = stored_matrix(spark, source_dir, "classic").drop(*SUPERSEDED)
    flags = life_stage(applications(spark, source_dir))
    extra = flags.select("SK_ID_CURR", *[F.col(c).cast("double").alias(c) for c in flags.columns
                                         if c != "SK_ID_CURR" and c not in base.columns])
    joined = base.join(extra, "SK_ID_CURR", "left")
    logged, _ = auto_log(joined)
    return logged


def feature_matrix_recency(spark: SparkSession, source_dir: str) -> DataFrame:
    """The second-generation matrix: peer residuals and row features with the
    table-prefixed recency blocks, stored like the first generation."""
    return feature_matrix_assembly(spark, source_dir, "recency")


def feature_matrix_raw(spark: SparkSession, source_dir: str) -> DataFrame:
    """The matrix without hand-made applicant features, as input to
    correlation studies and imputation experiments."""
    return feature_matrix_assembly(spark, source_dir, "raw")
