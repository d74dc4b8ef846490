-- Paid share, shortfall and time-decayed lateness per loan, then per applicant.
WITH r AS (
  SELECT SK_ID_PREV, SK_ID_CURR, AMT_INSTALMENT, AMT_PAYMENT, DAYS_ENTRY_PAYMENT,
    AMT_PAYMENT / nullif(AMT_INSTALMENT, 0) AS PAYMENT_PERC,
    AMT_INSTALMENT - AMT_PAYMENT AS PAYMENT_DIFF,
    coalesce(greatest((DAYS_ENTRY_PAYMENT - DAYS_INSTALMENT) / nullif(DAYS_INSTALMENT * DAYS_INSTALMENT, 0), 0), 0) AS DPD,
    coalesce(greatest((DAYS_INSTALMENT - DAYS_ENTRY_PAYMENT) / nullif(DAYS_INSTALMENT * DAYS_INSTALMENT, 0), 0), 0) AS DBD
  FROM installments_payments
),
l AS (
  SELECT SK_ID_PREV, SK_ID_CURR,
    max(DPD) AS DPD_MAX, avg(DPD) AS DPD_MEAN, coalesce(sum(DPD), 0) AS DPD_SUM,
    max(DBD) AS DBD_MAX, coalesce(sum(DBD), 0) AS DBD_SUM,
    avg(PAYMENT_PERC) AS PAYMENT_PERC_MEAN, coalesce(sum(PAYMENT_PERC), 0) AS PAYMENT_PERC_SUM,
    max(PAYMENT_DIFF) AS PAYMENT_DIFF_MAX, coalesce(sum(PAYMENT_DIFF), 0) AS PAYMENT_DIFF_SUM,
    coalesce(sum(AMT_INSTALMENT), 0) AS AMT_INSTALMENT_SUM,
    min(AMT_PAYMENT) AS AMT_PAYMENT_MIN, max(AMT_PAYMENT) AS AMT_PAYMENT_MAX, coalesce(sum(AMT_PAYMENT), 0) AS AMT_PAYMENT_SUM,
    max(DAYS_ENTRY_PAYMENT) AS DAYS_ENTRY_PAYMENT_MAX
  FROM r GROUP BY SK_ID_PREV, SK_ID_CURR
)
SELECT SK_ID_CURR,
  CAST(max(DPD_MAX) AS DOUBLE) AS INSTAL_DPD_MAX_MAX, CAST(avg(DPD_MEAN) AS DOUBLE) AS INSTAL_DPD_MEAN_MEAN,
  CAST(coalesce(sum(DPD_SUM), 0) AS DOUBLE) AS INSTAL_DPD_SUM_SUM,
  CAST(max(DBD_MAX) AS DOUBLE) AS INSTAL_DBD_MAX_MAX, CAST(coalesce(sum(DBD_SUM), 0) AS DOUBLE) AS INSTAL_DBD_SUM_SUM,
  CAST(avg(PAYMENT_PERC_MEAN) AS DOUBLE) AS INSTAL_PAYMENT_PERC_MEAN_MEAN,
  CAST(coalesce(sum(PAYMENT_PERC_SUM), 0) AS DOUBLE) AS INSTAL_PAYMENT_PERC_SUM_SUM,
  CAST(max(PAYMENT_DIFF_MAX) AS DOUBLE) AS INSTAL_PAYMENT_DIFF_MAX_MAX,
  CAST(coalesce(sum(PAYMENT_DIFF_SUM), 0) AS DOUBLE) AS INSTAL_PAYMENT_DIFF_SUM_SUM,
  CAST(coalesce(sum(AMT_INSTALMENT_SUM), 0) AS DOUBLE) AS INSTAL_AMT_INSTALMENT_SUM_SUM,
  CAST(min(AMT_PAYMENT_MIN) AS DOUBLE) AS INSTAL_AMT_PAYMENT_MIN_MIN,
  CAST(max(AMT_PAYMENT_MAX) AS DOUBLE) AS INSTAL_AMT_PAYMENT_MAX_MAX,
  CAST(coalesce(sum(AMT_PAYMENT_SUM), 0) AS DOUBLE) AS INSTAL_AMT_PAYMENT_SUM_SUM,
  CAST(max(DAYS_ENTRY_PAYMENT_MAX) AS DOUBLE) AS INSTAL_DAYS_ENTRY_PAYMENT_MAX_MAX
FROM l GROUP BY SK_ID_CURR
