"""Jobs over all history tables: links between tables, statistics of every column,
and ratios between segments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.safe import ratio
from ..functions.stats import stat
from ..operators.aggregate import segment_columns, to_long
from ..operators.clean import numeric_columns, string_columns
from ..operators.encode import fit_one_hot, long_values
from ..session import unique_dir
from ..sources.tables import applications, read_table
from . import bureau, previous

HISTORIES = ("bureau", "previous_application", "pos_cash_balance", "installments_payments", "credit_card_balance")
KEYS = ("SK_ID_CURR", "SK_ID_PREV", "SK_ID_BUREAU")

# ---------------------------------------------------------------------- links

# child table, parent table and the key that links them
LINKS = [(child, "applicants", "SK_ID_CURR") for child in ("bureau", "previous_application", "model_predictions")]
LINKS += [("bureau_balance", "bureau", "SK_ID_BUREAU")]
LINKS += [(child, "previous_application", "SK_ID_PREV") for child in ("pos_cash_balance", "installments_payments", "credit_card_balance")]


def link_problems(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Child rows that no parent row has the key of (``reason`` orphan), or that name
    another applicant than their parent does (``owner``)."""
    orphans = child.join(parent.select(key), key, "left_anti").select(*child.columns, F.lit("orphan").alias("reason"))
    if key == "SK_ID_CURR" or "SK_ID_CURR" not in child.columns:
        return orphans
    owners = parent.select(F.col(key).alias("_key"), F.col("SK_ID_CURR").alias("_owner")).dropDuplicates(["_key"])
    conflicts = child.join(owners, F.col(key) == F.col("_key")).where(F.col("SK_ID_CURR") != F.col("_owner"))
    return orphans.union(conflicts.select(*child.columns, F.lit("owner")))


def history_link_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """How well the history tables link to their parents; the rows that do not are set
    aside, a table for each child.  A child row with a null key is an orphan without a key."""
    quarantine, found = unique_dir(spark, "quarantine"), None
    for child_table, parent_table, key in LINKS:
        child = read_table(spark, source_dir, child_table)
        parent = applications(spark, source_dir) if parent_table == "applicants" else read_table(spark, source_dir, parent_table)
        path = f"{quarantine}/{child_table}"
        link_problems(child, parent, key).write.parquet(path)
        problems = spark.read.parquet(path)
        # one row for each key of either side
        keys = child.groupBy(key).agg(F.count(F.lit(1)).alias("n")).join(parent.select(key, F.lit(1).alias("known")).distinct(), key, "full")
        counts = keys.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n_rows"), F.coalesce(F.sum(F.when(F.col("known").isNull(), F.col("n"))), F.lit(0)).alias("n_orphan_rows"),
                          F.count_if(F.col("known").isNull() & F.col(key).isNotNull()).alias("n_orphan_keys"), F.count_if(F.col("n").isNull()).alias("n_childless"))
        conflicts = F.lit(problems.where("reason = 'owner'").count() if key == "SK_ID_PREV" else None).cast("long")
        link = counts.select(F.lit(child_table).alias("child_table"), F.lit(parent_table).alias("parent_table"), "*", conflicts.alias("n_owner_conflicts"))
        found = link if found is None else found.union(link)
    return found


# ----------------------------------------------------------------- all columns

STATISTICS = ("min", "max", "mean", "sum", "var")


def all_column_statistics(rows: DataFrame, key: str = "SK_ID_CURR") -> DataFrame:
    """``(key, column_name, category, min, max, mean, sum, var)`` for every column and key.

    A string column gives an indicator for each of its values and one for nulls (category
    null).  Their statistics follow from counts, so no 0/1 columns are made."""
    numbers = [c for c in numeric_columns(rows) if c not in KEYS]
    per_key = rows.groupBy(key).agg(F.count(F.lit(1)).alias("n"), *[stat(s, c).cast("double").alias(f"{c}__{s}") for c in numbers for s in STATISTICS])
    measures = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(None).cast("string").alias("category"),
                                            *[F.col(f"{c}__{s}").alias(s) for s in STATISTICS]) for c in numbers]))
    out = per_key.select(key, measures.alias("m")).select(key, "m.*")
    texts = string_columns(rows)
    if not texts:
        return out
    vocabulary = fit_one_hot(rows, texts)
    values = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(v).cast("string").alias("category")) for c in texts for v in [*vocabulary[c], None]]))
    counts = long_values(rows, texts, key).groupBy(F.col("_order").alias("_key"), F.col("column_name").alias("_column"), F.col("value").alias("_value")).agg(F.count(F.lit(1)).alias("k"))
    every = rows.groupBy(key).agg(F.count(F.lit(1)).cast("double").alias("n")).select(key, "n", values.alias("v")).select(key, "n", "v.*")
    same = (F.col(key) == F.col("_key")) & (F.col("column_name") == F.col("_column")) & F.col("category").eqNullSafe(F.col("_value"))
    k, n = F.coalesce("k", F.lit(0)).cast("double"), F.col("n")
    return out.union(every.join(counts, same, "left").select(
        key, "column_name", "category", (k == n).cast("double"), (k > 0).cast("double"), k / n, k, F.when(n > 1, k * (n - k) / (n * (n - 1)))))


def all_column_history_statistics(spark: SparkSession, source_dir: str) -> DataFrame:
    """The same five statistics of every column of every history table, for each applicant."""
    found = None
    for table in HISTORIES:
        part = all_column_statistics(read_table(spark, source_dir, table)).select(F.lit(table).alias("source"), "*")
        found = part if found is None else found.union(part)
    return found


# -------------------------------------------------------------- segment ratios

def segment_ratios(rows: DataFrame, recipe: dict[str, list[str]], over: F.Column, under: F.Column, name: str) -> DataFrame:
    """Each statistic over the rows of one segment, divided by the same over another's."""
    wide = rows.groupBy("SK_ID_CURR").agg(*segment_columns({"over": over, "under": under}, recipe, "{segment}_{col}_{STAT}"))
    names = [f"{c}_{s.upper()}" for c, stats in recipe.items() for s in stats]
    return to_long(wide.select("SK_ID_CURR", *[ratio(f"over_{n}", f"under_{n}").alias(name + n) for n in names]), ["SK_ID_CURR"])


def segment_ratio_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Active against closed credits, and approved against refused applications."""
    credits = read_table(spark, source_dir, "bureau").join(bureau.balance_rollup(read_table(spark, source_dir, "bureau_balance")), "SK_ID_BUREAU", "left")
    loans = read_table(spark, source_dir, "previous_application").select("*", *previous.approval_decay_columns())
    active, status = F.col("CREDIT_ACTIVE"), F.col("NAME_CONTRACT_STATUS")
    return segment_ratios(credits, bureau.CLASSIC_NUMERIC, active == "Active", active == "Closed", "NEW_RATIO_BURO_").union(
        segment_ratios(loans, previous.CLASSIC_NUMERIC, status == "Approved", status == "Refused", "NEW_RATIO_PREV_"))
