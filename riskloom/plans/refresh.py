"""Monthly renewal of stored history features."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.aggregate import to_long
from ..session import unique_dir
from ..sources.keyed import deliver, read_keyed
from ..sources.tables import read_table
from .card import recency_card
from .pos import recency_pos

MONTHLY = {"pos_cash_balance": recency_pos, "credit_card_balance": recency_card}


def refresh_features(history: DataFrame, arriving: DataFrame, features: Callable[[DataFrame], DataFrame],
                     root: str, name: str, delivery: str) -> list[int]:
    """Renew the stored features of the applicants who have ``arriving`` rows.

    Their features are built anew from ``history`` and ``arriving`` together;
    nobody else's rows are read into a feature or changed in the store.  Returns the
    parts of the store that were rewritten, none for a delivery applied before.
    """
    touched = arriving.select("SK_ID_CURR").distinct()
    rows = history.unionByName(arriving).join(touched, "SK_ID_CURR", "left_semi")
    return deliver(features(rows), root, name, ["SK_ID_CURR"], delivery)


def monthly_feature_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loan and card features after a new month of balances has arrived.

    Rows before month 0 are the history, whose features are stored first; those from
    month 0 on arrive after it, twice.  ``refreshed`` tells the applicants with arriving rows.
    """
    root, out = unique_dir(spark, "monthly_features"), None
    for source, features in MONTHLY.items():
        balances = read_table(spark, source_dir, source)
        history, arriving = balances.where("MONTHS_BALANCE < 0"), balances.where("MONTHS_BALANCE >= 0")
        deliver(features(history), root, source, ["SK_ID_CURR"], "0 history")
        for _ in range(2):
            refresh_features(history, arriving, features, root, source, "1 new month")
        touched = arriving.select("SK_ID_CURR", F.lit(True).alias("refreshed")).distinct()
        rows = to_long(read_keyed(spark, root, source), ["SK_ID_CURR"]).join(touched, "SK_ID_CURR", "left").select(
            F.lit(source).alias("source"), "SK_ID_CURR", "feature", "value", F.coalesce("refreshed", F.lit(False)).alias("refreshed"))
        out = rows if out is None else out.unionByName(rows)
    return out
