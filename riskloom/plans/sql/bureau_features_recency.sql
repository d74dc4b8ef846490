-- Second-generation bureau features per applicant, in long form.
WITH x AS (
  SELECT * REPLACE (
    CASE WHEN DAYS_CREDIT_ENDDATE < -40000 THEN NULL ELSE DAYS_CREDIT_ENDDATE END AS DAYS_CREDIT_ENDDATE,
    CASE WHEN DAYS_CREDIT_UPDATE < -40000 THEN NULL ELSE DAYS_CREDIT_UPDATE END AS DAYS_CREDIT_UPDATE,
    CASE WHEN DAYS_ENDDATE_FACT < -40000 THEN NULL ELSE DAYS_ENDDATE_FACT END AS DAYS_ENDDATE_FACT)
  FROM bureau
),
a AS (
  SELECT SK_ID_CURR,
    CAST(avg(DAYS_CREDIT) AS DOUBLE) AS DAYS_CREDIT_grouped_by_SK_ID_CURR_with_mean,
    CAST(min(DAYS_CREDIT) AS DOUBLE) AS DAYS_CREDIT_grouped_by_SK_ID_CURR_with_min,
    CAST(max(DAYS_CREDIT) AS DOUBLE) AS DAYS_CREDIT_grouped_by_SK_ID_CURR_with_max,
    CAST(coalesce(sum(DAYS_CREDIT), 0) AS DOUBLE) AS DAYS_CREDIT_grouped_by_SK_ID_CURR_with_sum,
    CAST(var_samp(DAYS_CREDIT) AS DOUBLE) AS DAYS_CREDIT_grouped_by_SK_ID_CURR_with_var,
    CAST(avg(AMT_ANNUITY) AS DOUBLE) AS AMT_ANNUITY_grouped_by_SK_ID_CURR_with_mean,
    CAST(min(AMT_ANNUITY) AS DOUBLE) AS AMT_ANNUITY_grouped_by_SK_ID_CURR_with_min,
    CAST(max(AMT_ANNUITY) AS DOUBLE) AS AMT_ANNUITY_grouped_by_SK_ID_CURR_with_max,
    CAST(coalesce(sum(AMT_ANNUITY), 0) AS DOUBLE) AS AMT_ANNUITY_grouped_by_SK_ID_CURR_with_sum,
    CAST(var_samp(AMT_ANNUITY) AS DOUBLE) AS AMT_ANNUITY_grouped_by_SK_ID_CURR_with_var,
    CAST(avg(AMT_CREDIT_SUM) AS DOUBLE) AS AMT_CREDIT_SUM_grouped_by_SK_ID_CURR_with_mean,
    CAST(min(AMT_CREDIT_SUM) AS DOUBLE) AS AMT_CREDIT_SUM_grouped_by_SK_ID_CURR_with_min,
    CAST(max(AMT_CREDIT_SUM) AS DOUBLE) AS AMT_CREDIT_SUM_grouped_by_SK_ID_CURR_with_max,
    CAST(coalesce(sum(AMT_CREDIT_SUM), 0) AS DOUBLE) AS AMT_CREDIT_SUM_grouped_by_SK_ID_CURR_with_sum,
    CAST(var_samp(AMT_CREDIT_SUM) AS DOUBLE) AS AMT_CREDIT_SUM_grouped_by_SK_ID_CURR_with_var,
    CAST(avg(AMT_CREDIT_SUM_DEBT) AS DOUBLE) AS AMT_CREDIT_SUM_DEBT_grouped_by_SK_ID_CURR_with_mean,
    CAST(min(AMT_CREDIT_SUM_DEBT) AS DOUBLE) AS AMT_CREDIT_SUM_DEBT_grouped_by_SK_ID_CURR_with_min,
    CAST(max(AMT_CREDIT_SUM_DEBT) AS DOUBLE) AS AMT_CREDIT_SUM_DEBT_grouped_by_SK_ID_CURR_with_max,
    CAST(coalesce(sum(AMT_CREDIT_SUM_DEBT), 0) AS DOUBLE) AS AMT_CREDIT_SUM_DEBT_grouped_by_SK_ID_CURR_with_sum,
    CAST(var_samp(AMT_CREDIT_SUM_DEBT) AS DOUBLE) AS AMT_CREDIT_SUM_DEBT_grouped_by_SK_ID_CURR_with_var,
    CAST(avg(AMT_CREDIT_SUM_LIMIT) AS DOUBLE) AS AMT_CREDIT_SUM_LIMIT_grouped_by_SK_ID_CURR_with_mean,
    CAST(min(AMT_CREDIT_SUM_LIMIT) AS DOUBLE) AS AMT_CREDIT_SUM_LIMIT_grouped_by_SK_ID_CURR_with_min,
    CAST(max(AMT_CREDIT_SUM_LIMIT) AS DOUBLE) AS AMT_CREDIT_SUM_LIMIT_grouped_by_SK_ID_CURR_with_max,
    CAST(coalesce(sum(AMT_CREDIT_SUM_LIMIT), 0) AS DOUBLE) AS AMT_CREDIT_SUM_LIMIT_grouped_by_SK_ID_CURR_with_sum,
    CAST(var_samp(AMT_CREDIT_SUM_LIMIT) AS DOUBLE) AS AMT_CREDIT_SUM_LIMIT_grouped_by_SK_ID_CURR_with_var,
    CAST(avg(AMT_CREDIT_SUM_OVERDUE) AS DOUBLE) AS AMT_CREDIT_SUM_OVERDUE_grouped_by_SK_ID_CURR_with_mean,
    CAST(min(AMT_CREDIT_SUM_OVERDUE) AS DOUBLE) AS AMT_CREDIT_SUM_OVERDUE_grouped_by_SK_ID_CURR_with_min,
    CAST(max(AMT_CREDIT_SUM_OVERDUE) AS DOUBLE) AS AMT_CREDIT_SUM_OVERDUE_grouped_by_SK_ID_CURR_with_max,
    CAST(coalesce(sum(AMT_CREDIT_SUM_OVERDUE), 0) AS DOUBLE) AS AMT_CREDIT_SUM_OVERDUE_grouped_by_SK_ID_CURR_with_sum,
    CAST(var_samp(AMT_CREDIT_SUM_OVERDUE) AS DOUBLE) AS AMT_CREDIT_SUM_OVERDUE_grouped_by_SK_ID_CURR_with_var,
    CAST(avg(AMT_CREDIT_MAX_OVERDUE) AS DOUBLE) AS AMT_CREDIT_MAX_OVERDUE_grouped_by_SK_ID_CURR_with_mean,
    CAST(min(AMT_CREDIT_MAX_OVERDUE) AS DOUBLE) AS AMT_CREDIT_MAX_OVERDUE_grouped_by_SK_ID_CURR_with_min,
    CAST(max(AMT_CREDIT_MAX_OVERDUE) AS DOUBLE) AS AMT_CREDIT_MAX_OVERDUE_grouped_by_SK_ID_CURR_with_max,
    CAST(coalesce(sum(AMT_CREDIT_MAX_OVERDUE), 0) AS DOUBLE) AS AMT_CREDIT_MAX_OVERDUE_grouped_by_SK_ID_CURR_with_sum,
    CAST(var_samp(AMT_CREDIT_MAX_OVERDUE) AS DOUBLE) AS AMT_CREDIT_MAX_OVERDUE_grouped_by_SK_ID_CURR_with_var,
    CAST(avg(CNT_CREDIT_PROLONG) AS DOUBLE) AS CNT_CREDIT_PROLONG_grouped_by_SK_ID_CURR_with_mean,
    CAST(min(CNT_CREDIT_PROLONG) AS DOUBLE) AS CNT_CREDIT_PROLONG_grouped_by_SK_ID_CURR_with_min,
    CAST(max(CNT_CREDIT_PROLONG) AS DOUBLE) AS CNT_CREDIT_PROLONG_grouped_by_SK_ID_CURR_with_max,
    CAST(coalesce(sum(CNT_CREDIT_PROLONG), 0) AS DOUBLE) AS CNT_CREDIT_PROLONG_grouped_by_SK_ID_CURR_with_sum,
    CAST(var_samp(CNT_CREDIT_PROLONG) AS DOUBLE) AS CNT_CREDIT_PROLONG_grouped_by_SK_ID_CURR_with_var,
    CAST(avg(CREDIT_DAY_OVERDUE) AS DOUBLE) AS CREDIT_DAY_OVERDUE_grouped_by_SK_ID_CURR_with_mean,
    CAST(min(CREDIT_DAY_OVERDUE) AS DOUBLE) AS CREDIT_DAY_OVERDUE_grouped_by_SK_ID_CURR_with_min,
    CAST(max(CREDIT_DAY_OVERDUE) AS DOUBLE) AS CREDIT_DAY_OVERDUE_grouped_by_SK_ID_CURR_with_max,
    CAST(coalesce(sum(CREDIT_DAY_OVERDUE), 0) AS DOUBLE) AS CREDIT_DAY_OVERDUE_grouped_by_SK_ID_CURR_with_sum,
    CAST(var_samp(CREDIT_DAY_OVERDUE) AS DOUBLE) AS CREDIT_DAY_OVERDUE_grouped_by_SK_ID_CURR_with_var,
    CAST(avg(DAYS_CREDIT_ENDDATE) AS DOUBLE) AS DAYS_CREDIT_ENDDATE_grouped_by_SK_ID_CURR_with_mean,
    CAST(min(DAYS_CREDIT_ENDDATE) AS DOUBLE) AS DAYS_CREDIT_ENDDATE_grouped_by_SK_ID_CURR_with_min,
    CAST(max(DAYS_CREDIT_ENDDATE) AS DOUBLE) AS DAYS_CREDIT_ENDDATE_grouped_by_SK_ID_CURR_with_max,
    CAST(coalesce(sum(DAYS_CREDIT_ENDDATE), 0) AS DOUBLE) AS DAYS_CREDIT_ENDDATE_grouped_by_SK_ID_CURR_with_sum,
    CAST(var_samp(DAYS_CREDIT_ENDDATE) AS DOUBLE) AS DAYS_CREDIT_ENDDATE_grouped_by_SK_ID_CURR_with_var,
    CAST(avg(DAYS_CREDIT_UPDATE) AS DOUBLE) AS DAYS_CREDIT_UPDATE_grouped_by_SK_ID_CURR_with_mean,
    CAST(min(DAYS_CREDIT_UPDATE) AS DOUBLE) AS DAYS_CREDIT_UPDATE_grouped_by_SK_ID_CURR_with_min,
    CAST(max(DAYS_CREDIT_UPDATE) AS DOUBLE) AS DAYS_CREDIT_UPDATE_grouped_by_SK_ID_CURR_with_max,
    CAST(coalesce(sum(DAYS_CREDIT_UPDATE), 0) AS DOUBLE) AS DAYS_CREDIT_UPDATE_grouped_by_SK_ID_CURR_with_sum,
    CAST(var_samp(DAYS_CREDIT_UPDATE) AS DOUBLE) AS DAYS_CREDIT_UPDATE_grouped_by_SK_ID_CURR_with_var,
    CAST(count(CREDIT_TYPE) AS DOUBLE) AS CREDIT_TYPE_grouped_by_SK_ID_CURR_with_count,
    CAST(count(*) AS DOUBLE) AS CREDIT_ACTIVE_grouped_by_SK_ID_CURR_with_size,
    CAST(count(DAYS_CREDIT) AS DOUBLE) AS bureau_number_of_past_loans,
    CAST(count(DISTINCT CREDIT_TYPE) AS DOUBLE) AS bureau_number_of_loan_types,
    avg(CASE WHEN CREDIT_ACTIVE IS DISTINCT FROM 'Closed' THEN 1.0 ELSE 0.0 END) AS bureau_credit_active_binary,
    avg(CASE WHEN DAYS_CREDIT_ENDDATE > 0 THEN 1.0 ELSE 0.0 END) AS bureau_credit_enddate_percentage,
    CAST(coalesce(sum(AMT_CREDIT_SUM_DEBT), 0) AS DOUBLE) AS bureau_total_customer_debt,
    CAST(coalesce(sum(AMT_CREDIT_SUM), 0) AS DOUBLE) AS bureau_total_customer_credit,
    CAST(coalesce(sum(AMT_CREDIT_SUM_OVERDUE), 0) AS DOUBLE) AS bureau_total_customer_overdue,
    CAST(coalesce(sum(CNT_CREDIT_PROLONG), 0) AS DOUBLE) AS bureau_average_creditdays_prolonged
  FROM x GROUP BY SK_ID_CURR
)
SELECT * FROM (SELECT *,
    bureau_number_of_past_loans / nullif(bureau_number_of_loan_types, 0) AS bureau_average_of_past_loans_per_type,
    bureau_total_customer_debt / nullif(bureau_total_customer_credit, 0) AS bureau_debt_credit_ratio,
    bureau_total_customer_overdue / nullif(bureau_total_customer_debt, 0) AS bureau_overdue_debt_ratio
  FROM a) w UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (SK_ID_CURR))))
