"""Jobs that follow loans day by day: arrears over time, and what was known when a loan was decided.

Amounts are added as decimals, so sums do not depend on the order of rows.  Rows are summed
by day before any window, so a window holds at most one row for each day however many rows a
loan or an applicant has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import read_table

INSTALLMENT = ["SK_ID_PREV", "NUM_INSTALMENT_VERSION", "NUM_INSTALMENT_NUMBER", "DAYS_INSTALMENT", "AMT_INSTALMENT"]


def amount(column: Column | str) -> Column:
    return F.coalesce(F.col(column) if isinstance(column, str) else column, F.lit(0.0)).cast("decimal(28,6)")


def loan_arrears(payments: DataFrame) -> DataFrame:
    """For each loan, its installments and how much it owed at worst, owes on day 0, and for how many days.

    Every installment is due once, however many payments it took; exactly repeated payments count once, and
    a payment without an amount or a day was not made.  Arrears below half a cent are none.  Days after 0
    count for nothing but the number of installments.
    """
    due = payments.select(*INSTALLMENT).distinct()
    paid = payments.distinct().dropna(subset=["AMT_PAYMENT", "DAYS_ENTRY_PAYMENT"])
    changes = due.select("SK_ID_PREV", F.ceil("DAYS_INSTALMENT").alias("day"), amount("AMT_INSTALMENT").alias("owed")).unionByName(
        paid.select("SK_ID_PREV", F.ceil("DAYS_ENTRY_PAYMENT").alias("day"), (-amount("AMT_PAYMENT")).alias("owed"))).where("day <= 0")
    by_day = changes.groupBy("SK_ID_PREV", "day").agg(F.sum("owed").alias("owed"))

    loan = Window.partitionBy("SK_ID_PREV").orderBy("day")
    balance = F.sum("owed").over(loan)
    spans = by_day.select("SK_ID_PREV", "day", F.when(balance >= F.lit("0.005").cast("decimal(5,3)"), balance).cast("double").alias("arrears"),
                          (F.lead("day", 1, 1).over(loan) - F.col("day")).alias("days"))
    # a run of days in arrears lasts until a span without any
    runs = spans.withColumn("run", F.count(F.when(F.col("arrears").isNull(), 1)).over(loan)).groupBy("SK_ID_PREV", "run").agg(
        F.max("arrears").alias("worst"), F.sum(F.when(F.col("arrears").isNotNull(), F.col("days"))).alias("days"),
        F.max(F.when(F.col("day") + F.col("days") == 1, F.col("arrears"))).alias("now"))
    found = runs.groupBy("SK_ID_PREV").agg(F.max("worst").alias("max_arrears"), F.max("now").alias("arrears_now"),
                                           F.sum("days").alias("days_in_arrears"), F.max("days").alias("longest_arrears"))
    return due.groupBy("SK_ID_PREV").agg(F.count(F.lit(1)).alias("installments")).join(found, "SK_ID_PREV", "left").fillna(0)


def loan_arrears_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return loan_arrears(read_table(spark, source_dir, "installments_payments"))


def known_before(previous: DataFrame, bureau: DataFrame, payments: DataFrame) -> DataFrame:
    """What the records of each applicant say before every day on which one of its applications was decided.

    Each record changes the counts from the day after its own on: a credit adds to the open ones when granted and
    takes itself off when it has ended.  Running sums over the days before give all decisions at once.
    """
    ended = F.greatest("DAYS_ENDDATE_FACT", "DAYS_CREDIT")
    late = F.col("DAYS_ENTRY_PAYMENT") > F.col("DAYS_INSTALMENT")

    def events(rows: DataFrame, day: Column | str, **changes: Column) -> DataFrame:
        return rows.select("SK_ID_CURR", (F.col(day) if isinstance(day, str) else day).cast("double").alias("day"), *[c.alias(n) for n, c in changes.items()])

    one, credit = F.lit(1), amount("AMT_CREDIT_SUM")
    parts = [events(previous, "DAYS_DECISION", prior_applications=one, prior_refused=(F.col("NAME_CONTRACT_STATUS") == "Refused").cast("int")),
             events(bureau, "DAYS_CREDIT", open_credits=one, open_credit_sum=credit),
             events(bureau.where(F.col("DAYS_ENDDATE_FACT").isNotNull()), ended, open_credits=-one, open_credit_sum=-credit),
             events(payments.where(F.col("DAYS_ENTRY_PAYMENT").isNotNull()), "DAYS_ENTRY_PAYMENT", payments=one, late_payments=late.cast("int"))]
    changes = parts[0]
    for part in parts[1:]:
        changes = changes.unionByName(part, allowMissingColumns=True)
    sums = [c for c in changes.columns if c not in ("SK_ID_CURR", "day")]
    by_day = changes.groupBy("SK_ID_CURR", "day").agg(*[F.sum(c).alias(c) for c in sums])
    before = Window.partitionBy("SK_ID_CURR").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    return by_day.select("SK_ID_CURR", "day", F.col("prior_applications").isNotNull().alias("decided"),
                         F.max(F.when(F.col("prior_applications") > 0, F.col("day"))).over(before).alias("last_day"),
                         *[F.coalesce(F.sum(c).over(before), F.lit(0)).cast("double" if c == "open_credit_sum" else "long").alias(c) for c in sums]).where("decided")


def decision_time_examples(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every earlier application with what was known before its decision, and its worst payment delay afterwards.

    Records dated on the decision day or later never reach the features.  Exactly repeated payments count once.
    """
    previous, bureau, payments = (read_table(spark, source_dir, t) for t in ("previous_application", "bureau", "installments_payments"))
    payments = payments.distinct()
    loans = previous.select("SK_ID_PREV", "SK_ID_CURR", "DAYS_DECISION")
    delays = payments.groupBy("SK_ID_PREV", "DAYS_ENTRY_PAYMENT").agg(
        F.max(F.col("DAYS_ENTRY_PAYMENT") - F.col("DAYS_INSTALMENT")).cast("double").alias("delay"))
    worst = delays.join(loans.select("SK_ID_PREV", "DAYS_DECISION"), "SK_ID_PREV").where("DAYS_ENTRY_PAYMENT >= DAYS_DECISION").groupBy(
        "SK_ID_PREV").agg(F.max("delay").alias("worst_delay"))
    known = known_before(previous, bureau, payments).withColumnRenamed("SK_ID_CURR", "_applicant")
    return loans.join(known, (F.col("SK_ID_CURR") == F.col("_applicant")) & (F.col("DAYS_DECISION") == F.col("day")), "left").join(
        worst, "SK_ID_PREV", "left").select(
        "SK_ID_PREV", "SK_ID_CURR", "DAYS_DECISION", "prior_applications", "prior_refused", (F.col("DAYS_DECISION") - F.col("last_day")).cast("int").alias("days_since_last"),
        "open_credits", "open_credit_sum", "payments", "late_payments", "worst_delay")
