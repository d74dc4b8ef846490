-- The 28 per-applicant ratio, difference and external-score features.
WITH a AS (
  SELECT * REPLACE (
    CASE WHEN DAYS_EMPLOYED = 365243 THEN NULL ELSE DAYS_EMPLOYED END AS DAYS_EMPLOYED,
    CASE WHEN DAYS_LAST_PHONE_CHANGE = 0 THEN NULL ELSE DAYS_LAST_PHONE_CHANGE END AS DAYS_LAST_PHONE_CHANGE)
  FROM (SELECT * FROM application_train UNION ALL BY NAME SELECT * FROM application_test)
)
SELECT SK_ID_CURR,
  AMT_ANNUITY / nullif(1 + AMT_INCOME_TOTAL, 0) AS annuity_income_percentage,
  OWN_CAR_AGE / nullif(DAYS_BIRTH, 0) AS car_to_birth_ratio,
  OWN_CAR_AGE / nullif(DAYS_EMPLOYED, 0) AS car_to_employ_ratio,
  CNT_CHILDREN / nullif(CNT_FAM_MEMBERS, 0) AS children_ratio,
  AMT_CREDIT / nullif(AMT_ANNUITY, 0) AS credit_to_annuity_ratio,
  AMT_CREDIT / nullif(AMT_GOODS_PRICE, 0) AS credit_to_goods_ratio,
  AMT_CREDIT / nullif(AMT_INCOME_TOTAL, 0) AS credit_to_income_ratio,
  DAYS_EMPLOYED / nullif(DAYS_BIRTH, 0) AS days_employed_percentage,
  AMT_INCOME_TOTAL / nullif(AMT_CREDIT, 0) AS income_credit_percentage,
  AMT_INCOME_TOTAL / nullif(1 + CNT_CHILDREN, 0) AS income_per_child,
  AMT_INCOME_TOTAL / nullif(CNT_FAM_MEMBERS, 0) AS income_per_person,
  AMT_ANNUITY / nullif(AMT_CREDIT, 0) AS payment_rate,
  DAYS_LAST_PHONE_CHANGE / nullif(DAYS_BIRTH, 0) AS phone_to_birth_ratio,
  DAYS_LAST_PHONE_CHANGE / nullif(DAYS_EMPLOYED, 0) AS phone_to_employ_ratio,
  2 * EXT_SOURCE_1 + 3 * EXT_SOURCE_2 + 4 * EXT_SOURCE_3 AS external_sources_weighted,
  CAST(CNT_FAM_MEMBERS - CNT_CHILDREN AS DOUBLE) AS cnt_non_child,
  CNT_CHILDREN / nullif(CNT_FAM_MEMBERS - CNT_CHILDREN, 0) AS child_to_non_child_ratio,
  AMT_INCOME_TOTAL / nullif(CNT_FAM_MEMBERS - CNT_CHILDREN, 0) AS income_per_non_child,
  AMT_CREDIT / nullif(CNT_FAM_MEMBERS, 0) AS credit_per_person,
  AMT_CREDIT / nullif(1 + CNT_CHILDREN, 0) AS credit_per_child,
  AMT_CREDIT / nullif(CNT_FAM_MEMBERS - CNT_CHILDREN, 0) AS credit_per_non_child,
  list_min(list_filter([EXT_SOURCE_1, EXT_SOURCE_2, EXT_SOURCE_3], lambda x: x IS NOT NULL)) AS external_sources_min,
  list_max(list_filter([EXT_SOURCE_1, EXT_SOURCE_2, EXT_SOURCE_3], lambda x: x IS NOT NULL)) AS external_sources_max,
  coalesce(list_sum(list_filter([EXT_SOURCE_1, EXT_SOURCE_2, EXT_SOURCE_3], lambda x: x IS NOT NULL)), 0.0) AS external_sources_sum,
  list_avg(list_filter([EXT_SOURCE_1, EXT_SOURCE_2, EXT_SOURCE_3], lambda x: x IS NOT NULL)) AS external_sources_mean,
  list_median(list_filter([EXT_SOURCE_1, EXT_SOURCE_2, EXT_SOURCE_3], lambda x: x IS NOT NULL)) AS external_sources_nanmedian,
  CAST(coalesce(DAYS_EMPLOYED < -2000, false) AS INTEGER) AS long_employment,
  CAST(coalesce(DAYS_BIRTH < -14000, false) AS INTEGER) AS retirement_age
FROM a
