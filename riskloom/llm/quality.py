"""Quality rules as a ledger of failure bits.

Every rule is evaluated once for each document.  The ledger keeps the
measurements and one bit for each failed rule; a policy is a versioned set of
bits, so trying another policy or taking a rule out reads the ledger, not the
texts.  All measurements are column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .tables import SPACES, texts_of

WINDOW = 8

# Each rule fails a document when its condition holds.  Bit i belongs to rule i:
# append new rules at the end, so that older ledgers keep their meaning.
RULES = {
    "few_words": "n_words < 20",
    "repeated_passages": "100 * n_repeat_words > 30 * n_words",
    "repeated_lines": "n_lines > 4 AND 100 * n_dup_lines > 50 * n_lines",
    "many_symbols": "10 * n_symbols > n_words AND n_symbols > 20",
    "short_words": "2 * word_chars < 4 * n_words",
    "long_words": "word_chars > 20 * n_words",
}

POLICIES = {
    "base": ("few_words", "repeated_passages"),
    "v1": tuple(RULES),
}


def _repeat_words(hashes: str) -> Column:
    """Words inside the windows whose hash occurs more than once in ``hashes``."""
    h = F.col(hashes)
    by_hash = F.array_sort(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
    # one-element arrays name an intermediate result for the next step
    twice = F.transform(F.array(by_hash), lambda s: F.filter(s, lambda x, i: (
        F.coalesce(F.get(s, i - 1)["h"] == x["h"], F.lit(False)) | F.coalesce(F.get(s, i + 1)["h"] == x["h"], F.lit(False)))))[0]
    starts = F.array_sort(F.transform(twice, lambda x: x["i"]))
    state = F.struct(F.lit(0).alias("words"), F.lit(-WINDOW).alias("last"))
    covered = F.aggregate(starts, state, lambda s, i: F.struct(
        (s["words"] + F.least(F.lit(WINDOW), i - s["last"])).alias("words"), i.alias("last")), lambda s: s["words"])
    return F.when(F.size(F.array_distinct(h)) < F.size(h), covered).otherwise(0)


def ledger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Measurements and ``failures`` (bit i set: the i-th of ``RULES`` failed) for
    each row of ``docs``.  A null text measures like an empty one: 0 everywhere."""
    text = F.col("text")
    trimmed = F.btrim(text, F.lit(" \t\n\x0b\f\r"))
    words = texts_of(docs, id_col, text_col).select(
        "doc_id", "text", F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, f"[{SPACES}]+")).alias("words"))
    hashed = words.select(
        "doc_id", F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(" \t\n\x0b\f\r")) != "").alias("lines"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"))
    measured = hashed.select(
        "doc_id", "n_words", "word_chars", "n_symbols", F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.when(F.col("n_words") < WINDOW, F.array().cast("array<bigint>")).otherwise(F.transform(
            F.sequence(F.lit(0), F.greatest(F.col("n_words").cast("int") - WINDOW, F.lit(0))),
            lambda i: F.xxhash64(*[F.get("hashes", i + k) for k in range(WINDOW)]))).alias("windows"))
    counts = [F.col(c) for c in measured.columns if c not in ("doc_id", "windows")] + [_repeat_words("windows").cast("long").alias("n_repeat_words")]
    # a filter on a measurement cannot move below a generator, where it would measure all over again
    counted = measured.select("doc_id", F.inline(F.array(F.struct(*counts))))
    failures = [F.when(F.expr(rule), F.lit(1 << i)).otherwise(0) for i, rule in enumerate(RULES.values())]
    return counted.withColumn("failures", sum(failures, F.lit(0)).cast("long"))


def mask(policy: str) -> int:
    """The bits of the rules that ``policy`` applies."""
    return sum(1 << list(RULES).index(rule) for rule in POLICIES[policy])


def passes(policy: str) -> Column:
    """Whether a ledger row passes every rule of ``policy``."""
    return F.col("failures").bitwiseAND(F.lit(mask(policy))) == 0


def ablation(rows: DataFrame, policy: str) -> DataFrame:
    """For each rule of ``policy``: documents that fail it, and documents that the
    policy would keep without it (``only``)."""
    failed = F.col("failures").bitwiseAND(F.lit(mask(policy)))
    patterns = rows.groupBy(failed.alias("failed")).count()  # at most one row for each set of rules
    each = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(1 << list(RULES).index(r)).alias("bit")) for r in POLICIES[policy]]))
    return (patterns.select("failed", "count", each.alias("r")).groupBy("r.rule").agg(
        F.sum(F.when(F.col("failed").bitwiseAND(F.col("r.bit")) != 0, F.col("count")).otherwise(0)).alias("failed"),
        F.sum(F.when(F.col("failed") == F.col("r.bit"), F.col("count")).otherwise(0)).alias("only")))
