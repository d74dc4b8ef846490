-- Second-generation card features per applicant, in long form.
WITH x AS (
  SELECT * REPLACE (
    CASE WHEN AMT_DRAWINGS_ATM_CURRENT < 0 THEN NULL ELSE AMT_DRAWINGS_ATM_CURRENT END AS AMT_DRAWINGS_ATM_CURRENT,
    CASE WHEN AMT_DRAWINGS_CURRENT < 0 THEN NULL ELSE AMT_DRAWINGS_CURRENT END AS AMT_DRAWINGS_CURRENT),
    AMT_BALANCE - lag(AMT_BALANCE) OVER (PARTITION BY SK_ID_CURR ORDER BY MONTHS_BALANCE, SK_ID_PREV) AS step
  FROM credit_card_balance
),
m AS (
  SELECT SK_ID_CURR,
    CAST(avg(AMT_BALANCE) AS DOUBLE) AS AMT_BALANCE_grouped_by_SK_ID_CURR_with_mean,
    CAST(min(AMT_BALANCE) AS DOUBLE) AS AMT_BALANCE_grouped_by_SK_ID_CURR_with_min,
    CAST(max(AMT_BALANCE) AS DOUBLE) AS AMT_BALANCE_grouped_by_SK_ID_CURR_with_max,
    CAST(coalesce(sum(AMT_BALANCE), 0) AS DOUBLE) AS AMT_BALANCE_grouped_by_SK_ID_CURR_with_sum,
    CAST(var_samp(AMT_BALANCE) AS DOUBLE) AS AMT_BALANCE_grouped_by_SK_ID_CURR_with_var,
    CAST(avg(AMT_CREDIT_LIMIT_ACTUAL) AS DOUBLE) AS AMT_CREDIT_LIMIT_ACTUAL_grouped_by_SK_ID_CURR_with_mean,
    CAST(min(AMT_CREDIT_LIMIT_ACTUAL) AS DOUBLE) AS AMT_CREDIT_LIMIT_ACTUAL_grouped_by_SK_ID_CURR_with_min,
    CAST(max(AMT_CREDIT_LIMIT_ACTUAL) AS DOUBLE) AS AMT_CREDIT_LIMIT_ACTUAL_grouped_by_SK_ID_CURR_with_max,
    CAST(coalesce(sum(AMT_CREDIT_LIMIT_ACTUAL), 0) AS DOUBLE) AS AMT_CREDIT_LIMIT_ACTUAL_grouped_by_SK_ID_CURR_with_sum,
    CAST(var_samp(AMT_CREDIT_LIMIT_ACTUAL) AS DOUBLE) AS AMT_CREDIT_LIMIT_ACTUAL_grouped_by_SK_ID_CURR_with_var,
    CAST(avg(AMT_DRAWINGS_ATM_CURRENT) AS DOUBLE) AS AMT_DRAWINGS_ATM_CURRENT_grouped_by_SK_ID_CURR_with_mean,
    CAST(min(AMT_DRAWINGS_ATM_CURRENT) AS DOUBLE) AS AMT_DRAWINGS_ATM_CURRENT_grouped_by_SK_ID_CURR_with_min,
    CAST(max(AMT_DRAWINGS_ATM_CURRENT) AS DOUBLE) AS AMT_DRAWINGS_ATM_CURRENT_grouped_by_SK_ID_CURR_with_max,
    CAST(coalesce(sum(AMT_DRAWINGS_ATM_CURRENT), 0) AS DOUBLE) AS AMT_DRAWINGS_ATM_CURRENT_grouped_by_SK_ID_CURR_with_sum,
    CAST(var_samp(AMT_DRAWINGS_ATM_CURRENT) AS DOUBLE) AS AMT_DRAWINGS_ATM_CURRENT_grouped_by_SK_ID_CURR_with_var,
    CAST(avg(AMT_DRAWINGS_CURRENT) AS DOUBLE) AS AMT_DRAWINGS_CURRENT_grouped_by_SK_ID_CURR_with_mean,
    CAST(min(AMT_DRAWINGS_CURRENT) AS DOUBLE) AS AMT_DRAWINGS_CURRENT_grouped_by_SK_ID_CURR_with_min,
    CAST(max(AMT_DRAWINGS_CURRENT) AS DOUBLE) AS AMT_DRAWINGS_CURRENT_grouped_by_SK_ID_CURR_with_max,
    CAST(coalesce(sum(AMT_DRAWINGS_CURRENT), 0) AS DOUBLE) AS AMT_DRAWINGS_CURRENT_grouped_by_SK_ID_CURR_with_sum,
    CAST(var_samp(AMT_DRAWINGS_CURRENT) AS DOUBLE) AS AMT_DRAWINGS_CURRENT_grouped_by_SK_ID_CURR_with_var,
    CAST(avg(AMT_DRAWINGS_OTHER_CURRENT) AS DOUBLE) AS AMT_DRAWINGS_OTHER_CURRENT_grouped_by_SK_ID_CURR_with_mean,
    CAST(min(AMT_DRAWINGS_OTHER_CURRENT) AS DOUBLE) AS AMT_DRAWINGS_OTHER_CURRENT_grouped_by_SK_ID_CURR_with_min,
    CAST(max(AMT_DRAWINGS_OTHER_CURRENT) AS DOUBLE) AS AMT_DRAWINGS_OTHER_CURRENT_grouped_by_SK_ID_CURR_with_max,
    CAST(coalesce(sum(AMT_DRAWINGS_OTHER_CURRENT), 0) AS DOUBLE) AS AMT_DRAWINGS_OTHER_CURRENT_grouped_by_SK_ID_CURR_with_sum,
    CAST(var_samp(AMT_DRAWINGS_OTHER_CURRENT) AS DOUBLE) AS AMT_DRAWINGS_OTHER_CURRENT_grouped_by_SK_ID_CURR_with_var,
    CAST(avg(AMT_DRAWINGS_POS_CURRENT) AS DOUBLE) AS AMT_DRAWINGS_POS_CURRENT_grouped_by_SK_ID_CURR_with_mean,
    CAST(min(AMT_DRAWINGS_POS_CURRENT) AS DOUBLE) AS AMT_DRAWINGS_POS_CURRENT_grouped_by_SK_ID_CURR_with_min,
    CAST(max(AMT_DRAWINGS_POS_CURRENT) AS DOUBLE) AS AMT_DRAWINGS_POS_CURRENT_grouped_by_SK_ID_CURR_with_max,
    CAST(coalesce(sum(AMT_DRAWINGS_POS_CURRENT), 0) AS DOUBLE) AS AMT_DRAWINGS_POS_CURRENT_grouped_by_SK_ID_CURR_with_sum,
    CAST(var_samp(AMT_DRAWINGS_POS_CURRENT) AS DOUBLE) AS AMT_DRAWINGS_POS_CURRENT_grouped_by_SK_ID_CURR_with_var,
    CAST(avg(AMT_PAYMENT_CURRENT) AS DOUBLE) AS AMT_PAYMENT_CURRENT_grouped_by_SK_ID_CURR_with_mean,
    CAST(min(AMT_PAYMENT_CURRENT) AS DOUBLE) AS AMT_PAYMENT_CURRENT_grouped_by_SK_ID_CURR_with_min,
    CAST(max(AMT_PAYMENT_CURRENT) AS DOUBLE) AS AMT_PAYMENT_CURRENT_grouped_by_SK_ID_CURR_with_max,
    CAST(coalesce(sum(AMT_PAYMENT_CURRENT), 0) AS DOUBLE) AS AMT_PAYMENT_CURRENT_grouped_by_SK_ID_CURR_with_sum,
    CAST(var_samp(AMT_PAYMENT_CURRENT) AS DOUBLE) AS AMT_PAYMENT_CURRENT_grouped_by_SK_ID_CURR_with_var,
    CAST(avg(CNT_DRAWINGS_ATM_CURRENT) AS DOUBLE) AS CNT_DRAWINGS_ATM_CURRENT_grouped_by_SK_ID_CURR_with_mean,
    CAST(min(CNT_DRAWINGS_ATM_CURRENT) AS DOUBLE) AS CNT_DRAWINGS_ATM_CURRENT_grouped_by_SK_ID_CURR_with_min,
    CAST(max(CNT_DRAWINGS_ATM_CURRENT) AS DOUBLE) AS CNT_DRAWINGS_ATM_CURRENT_grouped_by_SK_ID_CURR_with_max,
    CAST(coalesce(sum(CNT_DRAWINGS_ATM_CURRENT), 0) AS DOUBLE) AS CNT_DRAWINGS_ATM_CURRENT_grouped_by_SK_ID_CURR_with_sum,
    CAST(var_samp(CNT_DRAWINGS_ATM_CURRENT) AS DOUBLE) AS CNT_DRAWINGS_ATM_CURRENT_grouped_by_SK_ID_CURR_with_var,
    CAST(avg(CNT_DRAWINGS_CURRENT) AS DOUBLE) AS CNT_DRAWINGS_CURRENT_grouped_by_SK_ID_CURR_with_mean,
    CAST(min(CNT_DRAWINGS_CURRENT) AS DOUBLE) AS CNT_DRAWINGS_CURRENT_grouped_by_SK_ID_CURR_with_min,
    CAST(max(CNT_DRAWINGS_CURRENT) AS DOUBLE) AS CNT_DRAWINGS_CURRENT_grouped_by_SK_ID_CURR_with_max,
    CAST(coalesce(sum(CNT_DRAWINGS_CURRENT), 0) AS DOUBLE) AS CNT_DRAWINGS_CURRENT_grouped_by_SK_ID_CURR_with_sum,
    CAST(var_samp(CNT_DRAWINGS_CURRENT) AS DOUBLE) AS CNT_DRAWINGS_CURRENT_grouped_by_SK_ID_CURR_with_var,
    CAST(avg(CNT_DRAWINGS_OTHER_CURRENT) AS DOUBLE) AS CNT_DRAWINGS_OTHER_CURRENT_grouped_by_SK_ID_CURR_with_mean,
    CAST(min(CNT_DRAWINGS_OTHER_CURRENT) AS DOUBLE) AS CNT_DRAWINGS_OTHER_CURRENT_grouped_by_SK_ID_CURR_with_min,
    CAST(max(CNT_DRAWINGS_OTHER_CURRENT) AS DOUBLE) AS CNT_DRAWINGS_OTHER_CURRENT_grouped_by_SK_ID_CURR_with_max,
    CAST(coalesce(sum(CNT_DRAWINGS_OTHER_CURRENT), 0) AS DOUBLE) AS CNT_DRAWINGS_OTHER_CURRENT_grouped_by_SK_ID_CURR_with_sum,
    CAST(var_samp(CNT_DRAWINGS_OTHER_CURRENT) AS DOUBLE) AS CNT_DRAWINGS_OTHER_CURRENT_grouped_by_SK_ID_CURR_with_var,
    CAST(avg(CNT_INSTALMENT_MATURE_CUM) AS DOUBLE) AS CNT_INSTALMENT_MATURE_CUM_grouped_by_SK_ID_CURR_with_mean,
    CAST(min(CNT_INSTALMENT_MATURE_CUM) AS DOUBLE) AS CNT_INSTALMENT_MATURE_CUM_grouped_by_SK_ID_CURR_with_min,
    CAST(max(CNT_INSTALMENT_MATURE_CUM) AS DOUBLE) AS CNT_INSTALMENT_MATURE_CUM_grouped_by_SK_ID_CURR_with_max,
    CAST(coalesce(sum(CNT_INSTALMENT_MATURE_CUM), 0) AS DOUBLE) AS CNT_INSTALMENT_MATURE_CUM_grouped_by_SK_ID_CURR_with_sum,
    CAST(var_samp(CNT_INSTALMENT_MATURE_CUM) AS DOUBLE) AS CNT_INSTALMENT_MATURE_CUM_grouped_by_SK_ID_CURR_with_var,
    CAST(avg(MONTHS_BALANCE) AS DOUBLE) AS MONTHS_BALANCE_grouped_by_SK_ID_CURR_with_mean,
    CAST(min(MONTHS_BALANCE) AS DOUBLE) AS MONTHS_BALANCE_grouped_by_SK_ID_CURR_with_min,
    CAST(max(MONTHS_BALANCE) AS DOUBLE) AS MONTHS_BALANCE_grouped_by_SK_ID_CURR_with_max,
    CAST(coalesce(sum(MONTHS_BALANCE), 0) AS DOUBLE) AS MONTHS_BALANCE_grouped_by_SK_ID_CURR_with_sum,
    CAST(var_samp(MONTHS_BALANCE) AS DOUBLE) AS MONTHS_BALANCE_grouped_by_SK_ID_CURR_with_var,
    CAST(avg(SK_DPD) AS DOUBLE) AS SK_DPD_grouped_by_SK_ID_CURR_with_mean,
    CAST(min(SK_DPD) AS DOUBLE) AS SK_DPD_grouped_by_SK_ID_CURR_with_min,
    CAST(max(SK_DPD) AS DOUBLE) AS SK_DPD_grouped_by_SK_ID_CURR_with_max,
    CAST(coalesce(sum(SK_DPD), 0) AS DOUBLE) AS SK_DPD_grouped_by_SK_ID_CURR_with_sum,
    CAST(var_samp(SK_DPD) AS DOUBLE) AS SK_DPD_grouped_by_SK_ID_CURR_with_var,
    CAST(avg(SK_DPD_DEF) AS DOUBLE) AS SK_DPD_DEF_grouped_by_SK_ID_CURR_with_mean,
    CAST(min(SK_DPD_DEF) AS DOUBLE) AS SK_DPD_DEF_grouped_by_SK_ID_CURR_with_min,
    CAST(max(SK_DPD_DEF) AS DOUBLE) AS SK_DPD_DEF_grouped_by_SK_ID_CURR_with_max,
    CAST(coalesce(sum(SK_DPD_DEF), 0) AS DOUBLE) AS SK_DPD_DEF_grouped_by_SK_ID_CURR_with_sum,
    CAST(var_samp(SK_DPD_DEF) AS DOUBLE) AS SK_DPD_DEF_grouped_by_SK_ID_CURR_with_var,
    CAST(count(DISTINCT SK_ID_PREV) AS DOUBLE) AS credit_card_number_of_loans,
    avg(SK_DPD) AS credit_card_average_of_days_past_due,
    CAST(coalesce(sum(AMT_DRAWINGS_ATM_CURRENT), 0) AS DOUBLE) AS credit_card_drawings_atm,
    CAST(coalesce(sum(AMT_DRAWINGS_CURRENT), 0) AS DOUBLE) AS credit_card_drawings_total,
    avg(step) AS credit_card_monthly_diff
  FROM x GROUP BY SK_ID_CURR
),
pc AS (SELECT SK_ID_CURR, SK_ID_PREV, max(CNT_INSTALMENT_MATURE_CUM) AS mx FROM x GROUP BY SK_ID_CURR, SK_ID_PREV),
ti AS (SELECT SK_ID_CURR, CAST(coalesce(sum(mx), 0) AS DOUBLE) AS credit_card_total_installments FROM pc GROUP BY SK_ID_CURR),
pl AS (SELECT SK_ID_CURR, max(AMT_BALANCE) / nullif(AMT_CREDIT_LIMIT_ACTUAL, 0) AS ld FROM x
       GROUP BY SK_ID_CURR, SK_ID_PREV, AMT_CREDIT_LIMIT_ACTUAL),
lo AS (SELECT SK_ID_CURR, avg(ld) AS credit_card_avg_loading_of_credit_limit FROM pl GROUP BY SK_ID_CURR),
a AS (
  SELECT m.*, ti.credit_card_total_installments, lo.credit_card_avg_loading_of_credit_limit,
    m.credit_card_drawings_atm / nullif(m.credit_card_drawings_total, 0) AS credit_card_cash_card_ratio,
    ti.credit_card_total_installments / nullif(m.credit_card_number_of_loans, 0) AS credit_card_installments_per_loan
  FROM m LEFT JOIN ti ON m.SK_ID_CURR = ti.SK_ID_CURR LEFT JOIN lo ON m.SK_ID_CURR = lo.SK_ID_CURR
)
SELECT * FROM (SELECT * FROM a) w UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (SK_ID_CURR))))
