-- Five statistics of 14 card columns and the row count, per applicant, in long form.
WITH a AS (
  SELECT SK_ID_CURR,
    CAST(avg(AMT_BALANCE) AS DOUBLE) AS CC_AMT_BALANCE_MEAN,
    CAST(min(AMT_BALANCE) AS DOUBLE) AS CC_AMT_BALANCE_MIN,
    CAST(max(AMT_BALANCE) AS DOUBLE) AS CC_AMT_BALANCE_MAX,
    CAST(coalesce(sum(AMT_BALANCE), 0) AS DOUBLE) AS CC_AMT_BALANCE_SUM,
    CAST(var_samp(AMT_BALANCE) AS DOUBLE) AS CC_AMT_BALANCE_VAR,
    CAST(avg(AMT_CREDIT_LIMIT_ACTUAL) AS DOUBLE) AS CC_AMT_CREDIT_LIMIT_ACTUAL_MEAN,
    CAST(min(AMT_CREDIT_LIMIT_ACTUAL) AS DOUBLE) AS CC_AMT_CREDIT_LIMIT_ACTUAL_MIN,
    CAST(max(AMT_CREDIT_LIMIT_ACTUAL) AS DOUBLE) AS CC_AMT_CREDIT_LIMIT_ACTUAL_MAX,
    CAST(coalesce(sum(AMT_CREDIT_LIMIT_ACTUAL), 0) AS DOUBLE) AS CC_AMT_CREDIT_LIMIT_ACTUAL_SUM,
    CAST(var_samp(AMT_CREDIT_LIMIT_ACTUAL) AS DOUBLE) AS CC_AMT_CREDIT_LIMIT_ACTUAL_VAR,
    CAST(avg(AMT_DRAWINGS_ATM_CURRENT) AS DOUBLE) AS CC_AMT_DRAWINGS_ATM_CURRENT_MEAN,
    CAST(min(AMT_DRAWINGS_ATM_CURRENT) AS DOUBLE) AS CC_AMT_DRAWINGS_ATM_CURRENT_MIN,
    CAST(max(AMT_DRAWINGS_ATM_CURRENT) AS DOUBLE) AS CC_AMT_DRAWINGS_ATM_CURRENT_MAX,
    CAST(coalesce(sum(AMT_DRAWINGS_ATM_CURRENT), 0) AS DOUBLE) AS CC_AMT_DRAWINGS_ATM_CURRENT_SUM,
    CAST(var_samp(AMT_DRAWINGS_ATM_CURRENT) AS DOUBLE) AS CC_AMT_DRAWINGS_ATM_CURRENT_VAR,
    CAST(avg(AMT_DRAWINGS_CURRENT) AS DOUBLE) AS CC_AMT_DRAWINGS_CURRENT_MEAN,
    CAST(min(AMT_DRAWINGS_CURRENT) AS DOUBLE) AS CC_AMT_DRAWINGS_CURRENT_MIN,
    CAST(max(AMT_DRAWINGS_CURRENT) AS DOUBLE) AS CC_AMT_DRAWINGS_CURRENT_MAX,
    CAST(coalesce(sum(AMT_DRAWINGS_CURRENT), 0) AS DOUBLE) AS CC_AMT_DRAWINGS_CURRENT_SUM,
    CAST(var_samp(AMT_DRAWINGS_CURRENT) AS DOUBLE) AS CC_AMT_DRAWINGS_CURRENT_VAR,
    CAST(avg(AMT_DRAWINGS_OTHER_CURRENT) AS DOUBLE) AS CC_AMT_DRAWINGS_OTHER_CURRENT_MEAN,
    CAST(min(AMT_DRAWINGS_OTHER_CURRENT) AS DOUBLE) AS CC_AMT_DRAWINGS_OTHER_CURRENT_MIN,
    CAST(max(AMT_DRAWINGS_OTHER_CURRENT) AS DOUBLE) AS CC_AMT_DRAWINGS_OTHER_CURRENT_MAX,
    CAST(coalesce(sum(AMT_DRAWINGS_OTHER_CURRENT), 0) AS DOUBLE) AS CC_AMT_DRAWINGS_OTHER_CURRENT_SUM,
    CAST(var_samp(AMT_DRAWINGS_OTHER_CURRENT) AS DOUBLE) AS CC_AMT_DRAWINGS_OTHER_CURRENT_VAR,
    CAST(avg(AMT_DRAWINGS_POS_CURRENT) AS DOUBLE) AS CC_AMT_DRAWINGS_POS_CURRENT_MEAN,
    CAST(min(AMT_DRAWINGS_POS_CURRENT) AS DOUBLE) AS CC_AMT_DRAWINGS_POS_CURRENT_MIN,
    CAST(max(AMT_DRAWINGS_POS_CURRENT) AS DOUBLE) AS CC_AMT_DRAWINGS_POS_CURRENT_MAX,
    CAST(coalesce(sum(AMT_DRAWINGS_POS_CURRENT), 0) AS DOUBLE) AS CC_AMT_DRAWINGS_POS_CURRENT_SUM,
    CAST(var_samp(AMT_DRAWINGS_POS_CURRENT) AS DOUBLE) AS CC_AMT_DRAWINGS_POS_CURRENT_VAR,
    CAST(avg(AMT_PAYMENT_CURRENT) AS DOUBLE) AS CC_AMT_PAYMENT_CURRENT_MEAN,
    CAST(min(AMT_PAYMENT_CURRENT) AS DOUBLE) AS CC_AMT_PAYMENT_CURRENT_MIN,
    CAST(max(AMT_PAYMENT_CURRENT) AS DOUBLE) AS CC_AMT_PAYMENT_CURRENT_MAX,
    CAST(coalesce(sum(AMT_PAYMENT_CURRENT), 0) AS DOUBLE) AS CC_AMT_PAYMENT_CURRENT_SUM,
    CAST(var_samp(AMT_PAYMENT_CURRENT) AS DOUBLE) AS CC_AMT_PAYMENT_CURRENT_VAR,
    CAST(avg(CNT_DRAWINGS_ATM_CURRENT) AS DOUBLE) AS CC_CNT_DRAWINGS_ATM_CURRENT_MEAN,
    CAST(min(CNT_DRAWINGS_ATM_CURRENT) AS DOUBLE) AS CC_CNT_DRAWINGS_ATM_CURRENT_MIN,
    CAST(max(CNT_DRAWINGS_ATM_CURRENT) AS DOUBLE) AS CC_CNT_DRAWINGS_ATM_CURRENT_MAX,
    CAST(coalesce(sum(CNT_DRAWINGS_ATM_CURRENT), 0) AS DOUBLE) AS CC_CNT_DRAWINGS_ATM_CURRENT_SUM,
    CAST(var_samp(CNT_DRAWINGS_ATM_CURRENT) AS DOUBLE) AS CC_CNT_DRAWINGS_ATM_CURRENT_VAR,
    CAST(avg(CNT_DRAWINGS_CURRENT) AS DOUBLE) AS CC_CNT_DRAWINGS_CURRENT_MEAN,
    CAST(min(CNT_DRAWINGS_CURRENT) AS DOUBLE) AS CC_CNT_DRAWINGS_CURRENT_MIN,
    CAST(max(CNT_DRAWINGS_CURRENT) AS DOUBLE) AS CC_CNT_DRAWINGS_CURRENT_MAX,
    CAST(coalesce(sum(CNT_DRAWINGS_CURRENT), 0) AS DOUBLE) AS CC_CNT_DRAWINGS_CURRENT_SUM,
    CAST(var_samp(CNT_DRAWINGS_CURRENT) AS DOUBLE) AS CC_CNT_DRAWINGS_CURRENT_VAR,
    CAST(avg(CNT_DRAWINGS_OTHER_CURRENT) AS DOUBLE) AS CC_CNT_DRAWINGS_OTHER_CURRENT_MEAN,
    CAST(min(CNT_DRAWINGS_OTHER_CURRENT) AS DOUBLE) AS CC_CNT_DRAWINGS_OTHER_CURRENT_MIN,
    CAST(max(CNT_DRAWINGS_OTHER_CURRENT) AS DOUBLE) AS CC_CNT_DRAWINGS_OTHER_CURRENT_MAX,
    CAST(coalesce(sum(CNT_DRAWINGS_OTHER_CURRENT), 0) AS DOUBLE) AS CC_CNT_DRAWINGS_OTHER_CURRENT_SUM,
    CAST(var_samp(CNT_DRAWINGS_OTHER_CURRENT) AS DOUBLE) AS CC_CNT_DRAWINGS_OTHER_CURRENT_VAR,
    CAST(avg(CNT_INSTALMENT_MATURE_CUM) AS DOUBLE) AS CC_CNT_INSTALMENT_MATURE_CUM_MEAN,
    CAST(min(CNT_INSTALMENT_MATURE_CUM) AS DOUBLE) AS CC_CNT_INSTALMENT_MATURE_CUM_MIN,
    CAST(max(CNT_INSTALMENT_MATURE_CUM) AS DOUBLE) AS CC_CNT_INSTALMENT_MATURE_CUM_MAX,
    CAST(coalesce(sum(CNT_INSTALMENT_MATURE_CUM), 0) AS DOUBLE) AS CC_CNT_INSTALMENT_MATURE_CUM_SUM,
    CAST(var_samp(CNT_INSTALMENT_MATURE_CUM) AS DOUBLE) AS CC_CNT_INSTALMENT_MATURE_CUM_VAR,
    CAST(avg(MONTHS_BALANCE) AS DOUBLE) AS CC_MONTHS_BALANCE_MEAN,
    CAST(min(MONTHS_BALANCE) AS DOUBLE) AS CC_MONTHS_BALANCE_MIN,
    CAST(max(MONTHS_BALANCE) AS DOUBLE) AS CC_MONTHS_BALANCE_MAX,
    CAST(coalesce(sum(MONTHS_BALANCE), 0) AS DOUBLE) AS CC_MONTHS_BALANCE_SUM,
    CAST(var_samp(MONTHS_BALANCE) AS DOUBLE) AS CC_MONTHS_BALANCE_VAR,
    CAST(avg(SK_DPD) AS DOUBLE) AS CC_SK_DPD_MEAN,
    CAST(min(SK_DPD) AS DOUBLE) AS CC_SK_DPD_MIN,
    CAST(max(SK_DPD) AS DOUBLE) AS CC_SK_DPD_MAX,
    CAST(coalesce(sum(SK_DPD), 0) AS DOUBLE) AS CC_SK_DPD_SUM,
    CAST(var_samp(SK_DPD) AS DOUBLE) AS CC_SK_DPD_VAR,
    CAST(avg(SK_DPD_DEF) AS DOUBLE) AS CC_SK_DPD_DEF_MEAN,
    CAST(min(SK_DPD_DEF) AS DOUBLE) AS CC_SK_DPD_DEF_MIN,
    CAST(max(SK_DPD_DEF) AS DOUBLE) AS CC_SK_DPD_DEF_MAX,
    CAST(coalesce(sum(SK_DPD_DEF), 0) AS DOUBLE) AS CC_SK_DPD_DEF_SUM,
    CAST(var_samp(SK_DPD_DEF) AS DOUBLE) AS CC_SK_DPD_DEF_VAR,
    CAST(count(*) AS DOUBLE) AS CC_COUNT
  FROM credit_card_balance x GROUP BY SK_ID_CURR
)
SELECT * FROM (SELECT * FROM a) w UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (SK_ID_CURR))))
