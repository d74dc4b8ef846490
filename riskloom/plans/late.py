"""Features for applicants who arrive after everything was fitted.

Peer statistics and category codes are fitted on the labelled applicants and stored
once; the late applicants' rows are made from these stored parts and their own
histories, so nobody's values depend on who else arrives.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.aggregate import to_long
from ..operators.clean import string_columns
from ..operators.encode import apply_codes, fit_first_appearance
from ..operators.joins import assemble, prefix_columns
from ..session import stored, work_dir
from ..sources.fitted import FittedParts, Part
from ..sources.tables import read_table
from . import bureau, card, installments, pos, previous
from .application import education_gender_residuals
from .matrix import histories_of


def _own_features(apps: DataFrame, part: Part) -> DataFrame:
    """Peer residuals and category codes; groups and values that were not fitted give null and -1."""
    cats = string_columns(apps)
    vocabulary = part("codes", lambda: fit_first_appearance(apps, cats, order="SK_ID_CURR", start=1))
    codes = apply_codes(apps.select("SK_ID_CURR", *cats), vocabulary, cats, null_code=0, unseen_code=-1)
    return education_gender_residuals(apps, part).join(codes, "SK_ID_CURR")


def fit_late_features(spark: SparkSession, source_dir: str) -> FittedParts:
    """Fit and store what late applicants are measured against, on the labelled applicants."""
    root, name = work_dir(spark, "fitted"), _name(source_dir)
    fitted = FittedParts(spark, root)
    _own_features(read_table(spark, source_dir, "application_train"), fitted)
    fitted.publish(name)
    return FittedParts.load(spark, root, name)


def _name(source_dir: str) -> str:
    return f"late_{hashlib.sha1(source_dir.rstrip('/').encode()).hexdigest()[:12]}"


def late_features(spark: SparkSession, source_dir: str, apps: DataFrame, fitted: Part) -> DataFrame:
    """One wide row for each applicant in ``apps``; null history features without rows in that table."""
    apps = apps.transform(stored)
    t = histories_of(spark, source_dir, apps)
    histories = {"bureau__": bureau.recency_bureau(t("bureau")), "previous_applications__": previous.recency_previous(t("previous_application")),
                 "POS_CASH__": pos.recency_pos(t("pos_cash_balance")), "credit_card__": card.recency_card(t("credit_card_balance")),
                 "installments_payments__": installments.classic_installments(t("installments_payments"))}
    return assemble(_own_features(apps, fitted).transform(stored),
                    [prefix_columns(block, prefix, keep=["SK_ID_CURR"]).transform(stored) for prefix, block in histories.items()], "SK_ID_CURR")


def late_applicant_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """The unlabelled applicants' features, measured against the labelled ones."""
    fitted = fit_late_features(spark, source_dir)
    return to_long(late_features(spark, source_dir, read_table(spark, source_dir, "application_test"), fitted), ["SK_ID_CURR"])
