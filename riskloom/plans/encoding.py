"""Encoding jobs: ordinal vocabularies, one-hot and hybrid encodings."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.clean import string_columns
from ..operators.encode import fit_first_appearance, fit_one_hot, hybrid_encode as hybrid_op, one_hot
from ..session import work_dir
from ..sources.tables import applications, read_table


def ordinal_vocabulary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Codes from 1 by first appearance (smallest SK_ID_CURR) for every string
    column of both application tables (null is 0, unseen -1); the vocabulary
    is stored so later data can be encoded with it."""
    apps = applications(spark, source_dir)
    vocab = fit_first_appearance(apps, string_columns(apps), order="SK_ID_CURR", start=1)
    path = work_dir(spark, f"vocabularies/ordinal-{uuid.uuid4().hex[:8]}")
    vocab.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def _indicator_report(table: str, encoded: DataFrame, names: list[str], sources: dict[str, str]) -> DataFrame:
    sums = encoded.agg(*[F.count_if(F.col(n) == 1).alias(n) for n in names]) if names else None
    if sums is None:
        return None
    structs = [F.struct(F.lit(table).alias("table_name"), F.lit(sources[n]).alias("column_name"),
                        F.lit(n).alias("indicator"), F.col(n).cast("long").alias("n_ones")) for n in names]
    return sums.select(F.explode(F.array(*structs)).alias("_s")).select("_s.*")


ONE_HOT_TABLES = ["application_train", "application_test", "bureau", "previous_application", "pos_cash_balance",
                  "credit_card_balance"]


def one_hot_encode(spark: SparkSession, source_dir: str, null_indicator: bool = True) -> DataFrame:
    """One-hot encode every string column of each table; report each new
    indicator column (named column_value) and how many rows it marks."""
    parts = []
    for table in ONE_HOT_TABLES:
        df = read_table(spark, source_dir, table)
        cats = string_columns(df)
        vocab = fit_one_hot(df, cats)
        encoded, names = one_hot(df, vocab, null_indicator=null_indicator)
        sources = {}
        for c in cats:
            for n in names:
                if n.startswith(c + "_") and n not in sources:
                    sources[n] = c
        rep = _indicator_report(table, encoded, names, sources)
        if rep is not None:
            parts.append(rep)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def hybrid_encode(spark: SparkSession, source_dir: str) -> DataFrame:
    """Two-valued string columns as 0/1 codes, others one-hot (originals
    kept), for the application and previous-application tables; reports each
    new column with its count of ones."""
    parts = []
    for table, key in [("applications", "SK_ID_CURR"), ("previous_application", "SK_ID_PREV")]:
        df = applications(spark, source_dir) if table == "applications" else read_table(spark, source_dir, table)
        cats = string_columns(df)
        encoded, names = hybrid_op(df, cats, order=key)
        sources = {n: next(c for c in sorted(cats, key=len, reverse=True) if n.startswith(c + "_")) for n in names}
        parts.append(_indicator_report(table, encoded, names, sources))
    return parts[0].unionByName(parts[1])
