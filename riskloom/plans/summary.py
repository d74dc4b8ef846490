"""Applicant history summary: the smallest end-to-end credit job.

For each applicant (both application tables): outside credits counted and
summed overall and per status, the mean age of the three newest credits, and
income compared with the exact median income of the applicant's
organisation-type peers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.history import rank_newest
from ..operators.quantiles import exact_median
from ..sources.tables import applications, read_table

APPLICANT_HISTORY_SUMMARY_SQL = """
WITH spine AS (
  SELECT SK_ID_CURR, AMT_INCOME_TOTAL, ORGANIZATION_TYPE FROM application_train
  UNION ALL
  SELECT SK_ID_CURR, AMT_INCOME_TOTAL, ORGANIZATION_TYPE FROM application_test
),
b AS (
  SELECT SK_ID_CURR,
         count(*) AS n_credits,
         coalesce(sum(AMT_CREDIT_SUM), 0) AS credit_sum_all,
         CASE WHEN count(*) FILTER (WHERE CREDIT_ACTIVE = 'Active') > 0
              THEN coalesce(sum(AMT_CREDIT_SUM) FILTER (WHERE CREDIT_ACTIVE = 'Active'), 0) END AS credit_sum_active,
         CASE WHEN count(*) FILTER (WHERE CREDIT_ACTIVE = 'Closed') > 0
              THEN coalesce(sum(AMT_CREDIT_SUM) FILTER (WHERE CREDIT_ACTIVE = 'Closed'), 0) END AS credit_sum_closed
  FROM bureau GROUP BY SK_ID_CURR
),
ranked AS (
  SELECT SK_ID_CURR, DAYS_CREDIT,
         row_number() OVER (PARTITION BY SK_ID_CURR ORDER BY DAYS_CREDIT DESC, SK_ID_BUREAU DESC) AS rn
  FROM bureau
),
last3 AS (SELECT SK_ID_CURR, avg(DAYS_CREDIT) AS days_credit_last3_mean FROM ranked WHERE rn <= 3 GROUP BY SK_ID_CURR),
med AS (
  SELECT ORGANIZATION_TYPE, quantile_cont(AMT_INCOME_TOTAL, 0.5) AS m
  FROM spine WHERE ORGANIZATION_TYPE IS NOT NULL AND ORGANIZATION_TYPE <> 'XNA' AND AMT_INCOME_TOTAL IS NOT NULL
  GROUP BY ORGANIZATION_TYPE
)
SELECT s.SK_ID_CURR, b.n_credits, CAST(b.credit_sum_all AS DOUBLE) AS credit_sum_all,
       CAST(b.credit_sum_active AS DOUBLE) AS credit_sum_active, CAST(b.credit_sum_closed AS DOUBLE) AS credit_sum_closed,
       l.days_credit_last3_mean,
       s.AMT_INCOME_TOTAL - m.m AS income_org_median_diff
FROM spine s
LEFT JOIN b ON s.SK_ID_CURR = b.SK_ID_CURR
LEFT JOIN last3 l ON s.SK_ID_CURR = l.SK_ID_CURR
LEFT JOIN med m ON s.ORGANIZATION_TYPE = m.ORGANIZATION_TYPE AND s.ORGANIZATION_TYPE <> 'XNA'
"""


def _segment_sum(value: str, cond) -> F.Column:
    return F.when(F.count(F.when(cond, 1)) > 0, F.coalesce(F.sum(F.when(cond, F.col(value))), F.lit(0.0)))


def summarize_history(spine: DataFrame, bureau: DataFrame) -> DataFrame:
    """The summary over given frames (see module docstring)."""
    active = F.col("CREDIT_ACTIVE") == "Active"
    closed = F.col("CREDIT_ACTIVE") == "Closed"
    credits = bureau.groupBy("SK_ID_CURR").agg(
        F.count(F.lit(1)).alias("n_credits"),
        F.coalesce(F.sum("AMT_CREDIT_SUM"), F.lit(0.0)).cast("double").alias("credit_sum_all"),
        _segment_sum("AMT_CREDIT_SUM", active).cast("double").alias("credit_sum_active"),
        _segment_sum("AMT_CREDIT_SUM", closed).cast("double").alias("credit_sum_closed"),
    )
    newest = rank_newest(bureau.select("SK_ID_CURR", "SK_ID_BUREAU", "DAYS_CREDIT"), "SK_ID_CURR",
                         [F.col("DAYS_CREDIT").desc(), F.col("SK_ID_BUREAU").desc()], k_max=3)
    last3 = newest.groupBy("SK_ID_CURR").agg(F.avg("DAYS_CREDIT").alias("days_credit_last3_mean"))
    peers = spine.where(F.col("ORGANIZATION_TYPE") != "XNA")
    medians = exact_median(peers, ["ORGANIZATION_TYPE"], "AMT_INCOME_TOTAL", out="_org_median")
    out = (spine.join(credits, "SK_ID_CURR", "left")
           .join(last3, "SK_ID_CURR", "left")
           .join(medians, "ORGANIZATION_TYPE", "left"))
    return out.select(
        "SK_ID_CURR", "n_credits", "credit_sum_all", "credit_sum_active", "credit_sum_closed",
        F.col("days_credit_last3_mean").cast("double").alias("days_credit_last3_mean"),
        F.when(F.col("ORGANIZATION_TYPE") != "XNA",
               F.col("AMT_INCOME_TOTAL") - F.col("_org_median")).alias("income_org_median_diff"),
    )


def applicant_history_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    spine = applications(spark, source_dir).select("SK_ID_CURR", "AMT_INCOME_TOTAL", "ORGANIZATION_TYPE")
    bureau = read_table(spark, source_dir, "bureau")
    return summarize_history(spine, bureau)
