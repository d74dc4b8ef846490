"""Corpus preparation: from raw documents to the token ids of a weighted mix.

``run(spark, source_dir)`` applies the stages in turn to the ``documents``
table.  Each stage's result is written to the shared work folder, so a lost
executor repeats a part of one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.mixing import mixed_texts
from riskloom.llm.near_duplicates import near_duplicates
from riskloom.llm.personal_data import redact, tagger_for
from riskloom.llm.pieces import encode_pieces
from riskloom.llm.quality import ledger, passes
from riskloom.llm.queries import SOURCE_WEIGHTS
from riskloom.llm.tables import written


def _sized(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def keep_good_texts(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop the documents that the current quality policy rejects."""
    whole = docs.select(F.struct(*docs.columns).alias("doc"), "text")
    return ledger(whole, id_col="doc").where(passes("v1")).select("doc_id.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    keyed = docs.withColumn("_own", F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.xxhash64("text").alias("text")))
    kept = near_duplicates(keyed, percent=80, id_col="_own").where("kept").select(F.col("doc_id").alias("_own"))
    # rows that repeat both id and text count as one document
    return keyed.join(kept, "_own", "left_semi").dropDuplicates(["_own"]).drop("_own")


def hide_personal_data(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Replace personal data by its kind."""
    return _sized(redact(docs, tagger_for(docs)))


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Draw each source's share of words; each unbroken passage drawn is a row."""
    return _sized(mixed_texts(docs, SOURCE_WEIGHTS))


def encode_texts(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Turn texts into SentencePiece ids."""
    return encode_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("quality rules", keep_good_texts),
    ("near duplicates", drop_near_copies),
    ("personal data", hide_personal_data),
    ("source mix", mix_sources),
    ("piece ids", encode_texts),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over ``documents``; returns ``(doc_id, ids)``."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, source_dir), "corpus_pipeline")
    return docs
