"""Corpus jobs: each reads its table in ``source_dir`` and applies one operator."""

from __future__ import annotations

import hashlib
import os
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .gram_join import gram_join
from .licenses import scan_licenses
from .mixing import plan_mix
from .personal_data import KINDS, find_personal_data, tagger_for
from .pieces import decode_pieces, encode_pieces
from .near_duplicates import near_duplicates as link_near_duplicates
from .quality import RULES, ledger, passes
from .source_audit import source_divergence
from .tables import written
from .token_counts import count_tokens
from .token_frames import read_frames, write_frames
from .top_k import top_k
from .url_rules import UrlRule, alias_links, judge_urls
from .vector_codes import compress
from ..session import unique_dir
from ..sources import store

TOKEN_LIMIT = 512
END_ID = 2
SOURCE_WEIGHTS = (3, 1, 2)

URL_RULES = [
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
]


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def _tokenizer(name: str) -> str:
    """A tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Allow or block every page, following canonical links and refreshes."""
    pages = _table(spark, source_dir, "pages")
    return judge_urls(pages, URL_RULES, alias_links(pages))


def token_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all documents' token ids to seekable files and check what they hold."""
    # a URI: executors may write to any store that the shared folder lies in
    files_at, path = store._fs(spark, unique_dir(spark, "token_files"))
    folder = re.sub("^file:/+", "file:///", files_at.makeQualified(path).toString())
    files = write_frames(_table(spark, source_dir, "documents"), folder, _tokenizer("word_bpe_49k.json"), END_ID)
    return read_frames(files, folder).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group documents whose five-word shingles agree by 85 percent or more."""
    return link_near_duplicates(_table(spark, source_dir, "documents"), percent=85)


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of each document a mix of the weighted sources takes."""
    docs, taken = plan_mix(_table(spark, source_dir, "documents"), SOURCE_WEIGHTS)
    words = taken.groupBy("source_no", "start").agg(F.sum(F.col("last") - F.col("first")).alias("taken"))
    own = (F.col("size") > 0) & F.col("taken").isNotNull()
    return docs.join(words, ["source_no", "start"], "left").select(
        "doc_id", "size", "source_size", "target", F.when(own, F.col("taken")).otherwise(0).cast("long").alias("taken"))


def quality_ledger(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measure every document, and keep those that pass the current quality policy."""
    rows = ledger(_table(spark, source_dir, "documents"))
    base = ~passes("base")
    return rows.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                       base.alias("base_failed"), passes("v1").alias("kept"), "failures")


def token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count every document's tokens, and flag those over the limit."""
    counts = count_tokens(_table(spark, source_dir, "documents"), _tokenizer("byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def license_notices(spark: SparkSession, source_dir: str) -> DataFrame:
    """The licences that each document's notices name."""
    return scan_licenses(_table(spark, source_dir, "documents"))


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 best inner products of every twentieth vector."""
    return top_k(_table(spark, source_dir, "embeddings"), "vec_id % 20 = 0")


def piece_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Encode all documents to SentencePiece ids, and decode them again.

    ``restored`` tells whether a document came back as it was.  A text that itself
    holds the vocabulary's space mark gets a space there, and a null one is empty."""
    docs, model = _table(spark, source_dir, "documents"), _tokenizer("piece_bpe_32k.model")
    # the text travels with its id, so that no join has to bring it back
    encoded = encode_pieces(docs.select(F.struct("doc_id", F.xxhash64(F.coalesce("text", F.lit(""))).alias("hash")).alias("doc"), "text"), model, id_col="doc")
    whole = encoded.select(F.struct("doc_id", "ids").alias("doc_id"), "ids")
    return decode_pieces(whole, model).select(
        "doc_id.doc_id.doc_id", F.size("doc_id.ids").cast("long").alias("n_pieces"), "doc_id.ids",
        (F.xxhash64("text") == F.col("doc_id.doc_id.hash")).alias("restored"))


def personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data in every document: counts and positions."""
    docs = _table(spark, source_dir, "documents")
    found = find_personal_data(docs, tagger_for(docs))
    base = F.filter("spans", lambda s: s["by_pattern"])

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    counts = [F.size(F.array_remove(F.transform(base, lambda s: s["kind"] == kind), False)).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def vector_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every vector as 16 codebook indexes, its error, and the error summed over its label."""
    coded, books = compress(_table(spark, source_dir, "embeddings"))
    coded = written(coded, "vector_codes")
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    by_label = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", F.lower(F.array_join(F.transform("entries", lambda e: F.lpad(F.hex(e), 2, "0")), "")).alias("code"),
        "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def source_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far apart the sources of each language are, and which terms mark each source."""
    return source_divergence(_table(spark, source_dir, "documents"))


def similar_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group documents whose four-word shingles agree by 85 percent or more."""
    return gram_join(_table(spark, source_dir, "documents"), percent=85)
