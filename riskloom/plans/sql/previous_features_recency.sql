-- Second-generation previous-application features per applicant, in long form.
WITH x AS (
  SELECT * REPLACE (CASE WHEN DAYS_FIRST_DRAWING = 365243 THEN NULL ELSE DAYS_FIRST_DRAWING END AS DAYS_FIRST_DRAWING,
    CASE WHEN DAYS_FIRST_DUE = 365243 THEN NULL ELSE DAYS_FIRST_DUE END AS DAYS_FIRST_DUE,
    CASE WHEN DAYS_LAST_DUE_1ST_VERSION = 365243 THEN NULL ELSE DAYS_LAST_DUE_1ST_VERSION END AS DAYS_LAST_DUE_1ST_VERSION,
    CASE WHEN DAYS_LAST_DUE = 365243 THEN NULL ELSE DAYS_LAST_DUE END AS DAYS_LAST_DUE,
    CASE WHEN DAYS_TERMINATION = 365243 THEN NULL ELSE DAYS_TERMINATION END AS DAYS_TERMINATION),
    row_number() OVER (PARTITION BY SK_ID_CURR ORDER BY DAYS_DECISION DESC, SK_ID_PREV DESC) AS rn
  FROM previous_application
),
a AS (
  SELECT SK_ID_CURR,
    CAST(avg(AMT_ANNUITY) AS DOUBLE) AS AMT_ANNUITY_grouped_by_SK_ID_CURR_with_mean,
    CAST(min(AMT_ANNUITY) AS DOUBLE) AS AMT_ANNUITY_grouped_by_SK_ID_CURR_with_min,
    CAST(max(AMT_ANNUITY) AS DOUBLE) AS AMT_ANNUITY_grouped_by_SK_ID_CURR_with_max,
    CAST(coalesce(sum(AMT_ANNUITY), 0) AS DOUBLE) AS AMT_ANNUITY_grouped_by_SK_ID_CURR_with_sum,
    CAST(var_samp(AMT_ANNUITY) AS DOUBLE) AS AMT_ANNUITY_grouped_by_SK_ID_CURR_with_var,
    CAST(avg(AMT_APPLICATION) AS DOUBLE) AS AMT_APPLICATION_grouped_by_SK_ID_CURR_with_mean,
    CAST(min(AMT_APPLICATION) AS DOUBLE) AS AMT_APPLICATION_grouped_by_SK_ID_CURR_with_min,
    CAST(max(AMT_APPLICATION) AS DOUBLE) AS AMT_APPLICATION_grouped_by_SK_ID_CURR_with_max,
    CAST(coalesce(sum(AMT_APPLICATION), 0) AS DOUBLE) AS AMT_APPLICATION_grouped_by_SK_ID_CURR_with_sum,
    CAST(var_samp(AMT_APPLICATION) AS DOUBLE) AS AMT_APPLICATION_grouped_by_SK_ID_CURR_with_var,
    CAST(avg(AMT_CREDIT) AS DOUBLE) AS AMT_CREDIT_grouped_by_SK_ID_CURR_with_mean,
    CAST(min(AMT_CREDIT) AS DOUBLE) AS AMT_CREDIT_grouped_by_SK_ID_CURR_with_min,
    CAST(max(AMT_CREDIT) AS DOUBLE) AS AMT_CREDIT_grouped_by_SK_ID_CURR_with_max,
    CAST(coalesce(sum(AMT_CREDIT), 0) AS DOUBLE) AS AMT_CREDIT_grouped_by_SK_ID_CURR_with_sum,
    CAST(var_samp(AMT_CREDIT) AS DOUBLE) AS AMT_CREDIT_grouped_by_SK_ID_CURR_with_var,
    CAST(avg(AMT_DOWN_PAYMENT) AS DOUBLE) AS AMT_DOWN_PAYMENT_grouped_by_SK_ID_CURR_with_mean,
    CAST(min(AMT_DOWN_PAYMENT) AS DOUBLE) AS AMT_DOWN_PAYMENT_grouped_by_SK_ID_CURR_with_min,
    CAST(max(AMT_DOWN_PAYMENT) AS DOUBLE) AS AMT_DOWN_PAYMENT_grouped_by_SK_ID_CURR_with_max,
    CAST(coalesce(sum(AMT_DOWN_PAYMENT), 0) AS DOUBLE) AS AMT_DOWN_PAYMENT_grouped_by_SK_ID_CURR_with_sum,
    CAST(var_samp(AMT_DOWN_PAYMENT) AS DOUBLE) AS AMT_DOWN_PAYMENT_grouped_by_SK_ID_CURR_with_var,
    CAST(avg(AMT_GOODS_PRICE) AS DOUBLE) AS AMT_GOODS_PRICE_grouped_by_SK_ID_CURR_with_mean,
    CAST(min(AMT_GOODS_PRICE) AS DOUBLE) AS AMT_GOODS_PRICE_grouped_by_SK_ID_CURR_with_min,
    CAST(max(AMT_GOODS_PRICE) AS DOUBLE) AS AMT_GOODS_PRICE_grouped_by_SK_ID_CURR_with_max,
    CAST(coalesce(sum(AMT_GOODS_PRICE), 0) AS DOUBLE) AS AMT_GOODS_PRICE_grouped_by_SK_ID_CURR_with_sum,
    CAST(var_samp(AMT_GOODS_PRICE) AS DOUBLE) AS AMT_GOODS_PRICE_grouped_by_SK_ID_CURR_with_var,
    CAST(avg(CNT_PAYMENT) AS DOUBLE) AS CNT_PAYMENT_grouped_by_SK_ID_CURR_with_mean,
    CAST(min(CNT_PAYMENT) AS DOUBLE) AS CNT_PAYMENT_grouped_by_SK_ID_CURR_with_min,
    CAST(max(CNT_PAYMENT) AS DOUBLE) AS CNT_PAYMENT_grouped_by_SK_ID_CURR_with_max,
    CAST(coalesce(sum(CNT_PAYMENT), 0) AS DOUBLE) AS CNT_PAYMENT_grouped_by_SK_ID_CURR_with_sum,
    CAST(var_samp(CNT_PAYMENT) AS DOUBLE) AS CNT_PAYMENT_grouped_by_SK_ID_CURR_with_var,
    CAST(avg(DAYS_DECISION) AS DOUBLE) AS DAYS_DECISION_grouped_by_SK_ID_CURR_with_mean,
    CAST(min(DAYS_DECISION) AS DOUBLE) AS DAYS_DECISION_grouped_by_SK_ID_CURR_with_min,
    CAST(max(DAYS_DECISION) AS DOUBLE) AS DAYS_DECISION_grouped_by_SK_ID_CURR_with_max,
    CAST(coalesce(sum(DAYS_DECISION), 0) AS DOUBLE) AS DAYS_DECISION_grouped_by_SK_ID_CURR_with_sum,
    CAST(var_samp(DAYS_DECISION) AS DOUBLE) AS DAYS_DECISION_grouped_by_SK_ID_CURR_with_var,
    CAST(avg(HOUR_APPR_PROCESS_START) AS DOUBLE) AS HOUR_APPR_PROCESS_START_grouped_by_SK_ID_CURR_with_mean,
    CAST(min(HOUR_APPR_PROCESS_START) AS DOUBLE) AS HOUR_APPR_PROCESS_START_grouped_by_SK_ID_CURR_with_min,
    CAST(max(HOUR_APPR_PROCESS_START) AS DOUBLE) AS HOUR_APPR_PROCESS_START_grouped_by_SK_ID_CURR_with_max,
    CAST(coalesce(sum(HOUR_APPR_PROCESS_START), 0) AS DOUBLE) AS HOUR_APPR_PROCESS_START_grouped_by_SK_ID_CURR_with_sum,
    CAST(var_samp(HOUR_APPR_PROCESS_START) AS DOUBLE) AS HOUR_APPR_PROCESS_START_grouped_by_SK_ID_CURR_with_var,
    CAST(avg(RATE_DOWN_PAYMENT) AS DOUBLE) AS RATE_DOWN_PAYMENT_grouped_by_SK_ID_CURR_with_mean,
    CAST(min(RATE_DOWN_PAYMENT) AS DOUBLE) AS RATE_DOWN_PAYMENT_grouped_by_SK_ID_CURR_with_min,
    CAST(max(RATE_DOWN_PAYMENT) AS DOUBLE) AS RATE_DOWN_PAYMENT_grouped_by_SK_ID_CURR_with_max,
    CAST(coalesce(sum(RATE_DOWN_PAYMENT), 0) AS DOUBLE) AS RATE_DOWN_PAYMENT_grouped_by_SK_ID_CURR_with_sum,
    CAST(var_samp(RATE_DOWN_PAYMENT) AS DOUBLE) AS RATE_DOWN_PAYMENT_grouped_by_SK_ID_CURR_with_var,
    CAST(coalesce(max(CASE WHEN rn = 1 THEN NAME_CONTRACT_STATUS = 'Approved' END), false) AS DOUBLE) AS previous_application_prev_was_approved,
    CAST(coalesce(max(CASE WHEN rn = 1 THEN NAME_CONTRACT_STATUS = 'Refused' END), false) AS DOUBLE) AS previous_application_prev_was_refused,
    CAST(coalesce(max(CASE WHEN rn = 1 THEN NAME_CONTRACT_TYPE = 'Revolving loans' END), false) AS DOUBLE) AS prev_applications_prev_was_revolving_loan,
    CAST(count(DISTINCT SK_ID_PREV) AS DOUBLE) AS previous_application_number_of_prev_application,
    avg(CASE WHEN NAME_CONTRACT_STATUS = 'Refused' THEN 1.0 ELSE 0.0 END) AS previous_application_fraction_of_refused_applications,
    avg(CASE WHEN rn <= 1 THEN CNT_PAYMENT END) AS previous_application_term_of_last_1_credits_mean,
    avg(CASE WHEN rn <= 1 THEN DAYS_DECISION END) AS previous_application_days_decision_about_last_1_credits_mean,
    avg(CASE WHEN rn <= 1 THEN DAYS_FIRST_DRAWING END) AS previous_application_days_first_drawing_last_1_credits_mean,
    avg(CASE WHEN rn <= 2 THEN CNT_PAYMENT END) AS previous_application_term_of_last_2_credits_mean,
    avg(CASE WHEN rn <= 2 THEN DAYS_DECISION END) AS previous_application_days_decision_about_last_2_credits_mean,
    avg(CASE WHEN rn <= 2 THEN DAYS_FIRST_DRAWING END) AS previous_application_days_first_drawing_last_2_credits_mean,
    avg(CASE WHEN rn <= 3 THEN CNT_PAYMENT END) AS previous_application_term_of_last_3_credits_mean,
    avg(CASE WHEN rn <= 3 THEN DAYS_DECISION END) AS previous_application_days_decision_about_last_3_credits_mean,
    avg(CASE WHEN rn <= 3 THEN DAYS_FIRST_DRAWING END) AS previous_application_days_first_drawing_last_3_credits_mean,
    avg(CASE WHEN rn <= 4 THEN CNT_PAYMENT END) AS previous_application_term_of_last_4_credits_mean,
    avg(CASE WHEN rn <= 4 THEN DAYS_DECISION END) AS previous_application_days_decision_about_last_4_credits_mean,
    avg(CASE WHEN rn <= 4 THEN DAYS_FIRST_DRAWING END) AS previous_application_days_first_drawing_last_4_credits_mean,
    avg(CASE WHEN rn <= 5 THEN CNT_PAYMENT END) AS previous_application_term_of_last_5_credits_mean,
    avg(CASE WHEN rn <= 5 THEN DAYS_DECISION END) AS previous_application_days_decision_about_last_5_credits_mean,
    avg(CASE WHEN rn <= 5 THEN DAYS_FIRST_DRAWING END) AS previous_application_days_first_drawing_last_5_credits_mean
  FROM x GROUP BY SK_ID_CURR
)
SELECT * FROM (SELECT * FROM a) w UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (SK_ID_CURR))))
