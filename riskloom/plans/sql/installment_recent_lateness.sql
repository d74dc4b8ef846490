-- Payment lateness over the newest 5, 10 and all rows, its trend, and the newest loan's lateness.
WITH x AS (
  SELECT *, DAYS_ENTRY_PAYMENT - DAYS_INSTALMENT AS late,
    row_number() OVER (PARTITION BY SK_ID_CURR ORDER BY DAYS_INSTALMENT DESC, SK_ID_PREV DESC,
      DAYS_ENTRY_PAYMENT DESC NULLS LAST, AMT_PAYMENT DESC NULLS LAST, AMT_INSTALMENT DESC,
      NUM_INSTALMENT_NUMBER DESC, NUM_INSTALMENT_VERSION DESC) AS rn
  FROM installments_payments
),
a AS (
  SELECT SK_ID_CURR,
    avg(CASE WHEN rn <= 5 THEN late END) AS late_mean_last_5,
    avg(CASE WHEN rn <= 10 THEN late END) AS late_mean_last_10,
    avg(late) AS late_mean_all,
    avg(CASE WHEN rn <= 10 THEN CASE WHEN late > 0 THEN 1.0 ELSE 0.0 END END) AS late_share_last_10,
    CASE WHEN count(CASE WHEN rn <= 10 THEN 1 END) = 0 THEN NULL WHEN count(CASE WHEN rn <= 10 THEN late END) < count(CASE WHEN rn <= 10 THEN 1 END) THEN NULL WHEN count(CASE WHEN rn <= 10 THEN 1 END) = 1 THEN 0.0 ELSE regr_slope(CASE WHEN rn <= 10 THEN CAST(late AS DOUBLE) END, CASE WHEN rn <= 10 THEN rn - 1.0 END) END AS late_trend_last_10
  FROM x GROUP BY SK_ID_CURR
),
newest AS (SELECT SK_ID_CURR, SK_ID_PREV FROM x WHERE rn = 1),
l AS (
  SELECT x.SK_ID_CURR, count(*) AS last_loan_rows, avg(late) AS last_loan_late_mean
  FROM x JOIN newest n ON x.SK_ID_CURR = n.SK_ID_CURR AND x.SK_ID_PREV = n.SK_ID_PREV GROUP BY x.SK_ID_CURR
)
SELECT a.SK_ID_CURR, late_mean_last_5, late_mean_last_10, late_mean_all, late_share_last_10, late_trend_last_10,
  last_loan_rows, last_loan_late_mean
FROM a JOIN l ON a.SK_ID_CURR = l.SK_ID_CURR
