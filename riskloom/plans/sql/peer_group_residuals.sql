-- Each applicant against its (education, gender) peer group, in long form.
WITH a AS (
  SELECT * REPLACE (
    CASE WHEN CODE_GENDER = 'XNA' THEN NULL ELSE CODE_GENDER END AS CODE_GENDER,
    CASE WHEN DAYS_EMPLOYED = 365243 THEN NULL ELSE DAYS_EMPLOYED END AS DAYS_EMPLOYED,
    CASE WHEN DAYS_LAST_PHONE_CHANGE = 0 THEN NULL ELSE DAYS_LAST_PHONE_CHANGE END AS DAYS_LAST_PHONE_CHANGE)
  FROM (SELECT * FROM application_train UNION ALL BY NAME SELECT * FROM application_test)
),
g AS (
  SELECT NAME_EDUCATION_TYPE, CODE_GENDER,
    min(AMT_CREDIT) AS AMT_CREDIT__min,
    avg(AMT_CREDIT) AS AMT_CREDIT__avg,
    max(AMT_CREDIT) AS AMT_CREDIT__max,
    min(AMT_ANNUITY) AS AMT_ANNUITY__min,
    avg(AMT_ANNUITY) AS AMT_ANNUITY__avg,
    max(AMT_ANNUITY) AS AMT_ANNUITY__max,
    min(AMT_INCOME_TOTAL) AS AMT_INCOME_TOTAL__min,
    avg(AMT_INCOME_TOTAL) AS AMT_INCOME_TOTAL__avg,
    max(AMT_INCOME_TOTAL) AS AMT_INCOME_TOTAL__max,
    min(AMT_GOODS_PRICE) AS AMT_GOODS_PRICE__min,
    avg(AMT_GOODS_PRICE) AS AMT_GOODS_PRICE__avg,
    max(AMT_GOODS_PRICE) AS AMT_GOODS_PRICE__max,
    min(EXT_SOURCE_1) AS EXT_SOURCE_1__min,
    avg(EXT_SOURCE_1) AS EXT_SOURCE_1__avg,
    max(EXT_SOURCE_1) AS EXT_SOURCE_1__max,
    min(EXT_SOURCE_2) AS EXT_SOURCE_2__min,
    avg(EXT_SOURCE_2) AS EXT_SOURCE_2__avg,
    max(EXT_SOURCE_2) AS EXT_SOURCE_2__max,
    min(EXT_SOURCE_3) AS EXT_SOURCE_3__min,
    avg(EXT_SOURCE_3) AS EXT_SOURCE_3__avg,
    max(EXT_SOURCE_3) AS EXT_SOURCE_3__max,
    min(OWN_CAR_AGE) AS OWN_CAR_AGE__min,
    avg(OWN_CAR_AGE) AS OWN_CAR_AGE__avg,
    max(OWN_CAR_AGE) AS OWN_CAR_AGE__max,
    min(REGION_POPULATION_RELATIVE) AS REGION_POPULATION_RELATIVE__min,
    avg(REGION_POPULATION_RELATIVE) AS REGION_POPULATION_RELATIVE__avg,
    max(REGION_POPULATION_RELATIVE) AS REGION_POPULATION_RELATIVE__max,
    min(DAYS_REGISTRATION) AS DAYS_REGISTRATION__min,
    avg(DAYS_REGISTRATION) AS DAYS_REGISTRATION__avg,
    max(DAYS_REGISTRATION) AS DAYS_REGISTRATION__max,
    min(CNT_CHILDREN) AS CNT_CHILDREN__min,
    avg(CNT_CHILDREN) AS CNT_CHILDREN__avg,
    max(CNT_CHILDREN) AS CNT_CHILDREN__max,
    min(CNT_FAM_MEMBERS) AS CNT_FAM_MEMBERS__min,
    avg(CNT_FAM_MEMBERS) AS CNT_FAM_MEMBERS__avg,
    max(CNT_FAM_MEMBERS) AS CNT_FAM_MEMBERS__max,
    min(DAYS_ID_PUBLISH) AS DAYS_ID_PUBLISH__min,
    avg(DAYS_ID_PUBLISH) AS DAYS_ID_PUBLISH__avg,
    max(DAYS_ID_PUBLISH) AS DAYS_ID_PUBLISH__max,
    min(DAYS_BIRTH) AS DAYS_BIRTH__min,
    avg(DAYS_BIRTH) AS DAYS_BIRTH__avg,
    max(DAYS_BIRTH) AS DAYS_BIRTH__max,
    min(DAYS_EMPLOYED) AS DAYS_EMPLOYED__min,
    avg(DAYS_EMPLOYED) AS DAYS_EMPLOYED__avg,
    max(DAYS_EMPLOYED) AS DAYS_EMPLOYED__max
  FROM a WHERE NAME_EDUCATION_TYPE IS NOT NULL AND CODE_GENDER IS NOT NULL
  GROUP BY NAME_EDUCATION_TYPE, CODE_GENDER
),
wide AS (
  SELECT a.SK_ID_CURR,
    CAST(a.AMT_CREDIT - g.AMT_CREDIT__min AS DOUBLE) AS AMT_CREDIT_grouped_by_NAME_EDUCATION_TYPE_and_CODE_GENDER_with_min_diff,
    CAST(abs(a.AMT_CREDIT - g.AMT_CREDIT__min) AS DOUBLE) AS AMT_CREDIT_grouped_by_NAME_EDUCATION_TYPE_and_CODE_GENDER_with_min_abs_diff,
    CAST(a.AMT_CREDIT - g.AMT_CREDIT__avg AS DOUBLE) AS AMT_CREDIT_grouped_by_NAME_EDUCATION_TYPE_and_CODE_GENDER_with_mean_diff,
    CAST(abs(a.AMT_CREDIT - g.AMT_CREDIT__avg) AS DOUBLE) AS AMT_CREDIT_grouped_by_NAME_EDUCATION_TYPE_and_CODE_GENDER_with_mean_abs_diff,
    CAST(a.AMT_CREDIT - g.AMT_CREDIT__max AS DOUBLE) AS AMT_CREDIT_grouped_by_NAME_EDUCATION_TYPE_and_CODE_GENDER_with_max_diff,
    CAST(abs(a.AMT_CREDIT - g.AMT_CREDIT__max) AS DOUBLE) AS AMT_CREDIT_grouped_by_NAME_EDUCATION_TYPE_and_CODE_GENDER_with_max_abs_diff,
    CAST(a.AMT_ANNUITY - g.AMT_ANNUITY__min AS DOUBLE) AS AMT_ANNUITY_grouped_by_NAME_EDUCATION_TYPE_and_CODE_GENDER_with_min_diff,
    CAST(abs(a.AMT_ANNUITY - g.AMT_ANNUITY__min) AS DOUBLE) AS AMT_ANNUITY_grouped_by_NAME_EDUCATION_TYPE_and_CODE_GENDER_with_min_abs_diff,
    CAST(a.AMT_ANNUITY - g.AMT_ANNUITY__avg AS DOUBLE) AS AMT_ANNUITY_grouped_by_NAME_EDUCATION_TYPE_and_CODE_GENDER_with_mean_diff,
    CAST(abs(a.AMT_ANNUITY - g.AMT_ANNUITY__avg) AS DOUBLE) AS AMT_ANNUITY_grouped_by_NAME_EDUCATION_TYPE_and_CODE_GENDER_with_mean_abs_diff,
    CAST(a.AMT_ANNUITY - g.AMT_ANNUITY__max AS DOUBLE) AS AMT_ANNUITY_grouped_by_NAME_EDUCATION_TYPE_and_CODE_GENDER_with_max_diff,
    CAST(abs(a.AMT_ANNUITY - g.AMT_ANNUITY__max) AS DOUBLE) AS AMT_ANNUITY_grouped_by_NAME_EDUCATION_TYPE_and_CODE_GENDER_with_max_abs_diff,
    CAST(a.AMT_INCOME_TOTAL - g.AMT_INCOME_TOTAL__min AS DOUBLE) AS AMT_INCOME_TOTAL_grouped_by_NAME_EDUCATION_TYPE_and_CODE_GENDER_with_min_diff,
    CAST(abs(a.AMT_INCOME_TOTAL - g.AMT_INCOME_TOTAL__min) AS DOUBLE) AS AMT_INCOME_TOTAL_grouped_by_NAME_EDUCATION_TYPE_and_CODE_GENDER_with_min_abs_diff,
    CAST(a.AMT_INCOME_TOTAL - g.AMT_INCOME_TOTAL__avg AS DOUBLE) AS AMT_INCOME_TOTAL_grouped_by_NAME_EDUCATION_TYPE_and_CODE_GENDER_with_mean_diff,
    CAST(abs(a.AMT_INCOME_TOTAL - g.AMT_INCOME_TOTAL__avg) AS DOUBLE) AS AMT_INCOME_TOTAL_grouped_by_NAME_EDUCATION_TYPE_and_CODE_GENDER_with_mean_abs_diff,
    CAST(a.AMT_INCOME_TOTAL - g.AMT_INCOME_TOTAL__max AS DOUBLE) AS AMT_INCOME_TOTAL_grouped_by_NAME_EDUCATION_TYPE_and_CODE_GENDER_with_max_diff,
    CAST(abs(a.AMT_INCOME_TOTAL - g.AMT_INCOME_TOTAL__max) AS DOUBLE) AS AMT_INCOME_TOTAL_grouped_by_NAME_EDUCATION_TYPE_and_CODE_GENDER_with_max_abs_diff,
    CAST(a.AMT_GOODS_PRICE - g.AMT_GOODS_PRICE__min AS DOUBLE) AS AMT_GOODS_PRICE_grouped_by_NAME_EDUCATION_TYPE_and_CODE_GENDER_with_min_diff,
    CAST(abs(a.AMT_GOODS_PRICE - g.AMT_GOODS_PRICE__min) AS DOUBLE) AS AMT_GOODS_PRICE_grouped_by_NAME_EDUCATION_TYPE_and_CODE_GENDER_with_min_abs_diff,
    CAST(a.AMT_GOODS_PRICE - g.AMT_GOODS_PRICE__avg AS DOUBLE) AS AMT_GOODS_PRICE_grouped_by_NAME_EDUCATION_TYPE_and_CODE_GENDER_with_mean_diff,
    CAST(abs(a.AMT_GOODS_PRICE - g.AMT_GOODS_PRICE__avg) AS DOUBLE) AS AMT_GOODS_PRICE_grouped_by_NAME_EDUCATION_TYPE_and_CODE_GENDER_with_mean_abs_diff,
    CAST(a.AMT_GOODS_PRICE - g.AMT_GOODS_PRICE__max AS DOUBLE) AS AMT_GOODS_PRICE_grouped_by_NAME_EDUCATION_TYPE_and_CODE_GENDER_with_max_diff,
    CAST(abs(a.AMT_GOODS_PRICE - g.AMT_GOODS_PRICE__max) AS DOUBLE) AS AMT_GOODS_PRICE_grouped_by_NAME_EDUCATION_TYPE_and_CODE_GENDER_with_max_abs_diff,
    CAST(a.EXT_SOURCE_1 - g.EXT_SOURCE_1__min AS DOUBLE) AS EXT_SOURCE_1_grouped_by_NAME_EDUCATION_TYPE_and_CODE_GENDER_with_min_diff,
    CAST(abs(a.EXT_SOURCE_1 - g.EXT_SOURCE_1__min) AS DOUBLE) AS EXT_SOURCE_1_grouped_by_NAME_EDUCATION_TYPE_and_CODE_GENDER_with_min_abs_diff,
    CAST(a.EXT_SOURCE_1 - g.EXT_SOURCE_1__avg AS DOUBLE) AS EXT_SOURCE_1_grouped_by_NAME_EDUCATION_TYPE_and_CODE_GENDER_with_mean_diff,
    CAST(abs(a.EXT_SOURCE_1 - g.EXT_SOURCE_1__avg) AS DOUBLE) AS EXT_SOURCE_1_grouped_by_NAME_EDUCATION_TYPE_and_CODE_GENDER_with_mean_abs_diff,
    CAST(a.EXT_SOURCE_1 - g.EXT_SOURCE_1__max AS DOUBLE) AS EXT_SOURCE_1_grouped_by_NAME_EDUCATION_TYPE_and_CODE_GENDER_with_max_diff,
    CAST(abs(a.EXT_SOURCE_1 - g.EXT_SOURCE_1__max) AS DOUBLE) AS EXT_SOURCE_1_grouped_by_NAME_EDUCATION_TYPE_and_CODE_GENDER_with_max_abs_diff,
    CAST(a.EXT_SOURCE_2 - g.EXT_SOURCE_2__min AS DOUBLE) AS EXT_SOURCE_2_grouped_by_NAME_EDUCATION_TYPE_and_CODE_GENDER_with_min_diff,
    CAST(abs(a.EXT_SOURCE_2 - g.EXT_SOURCE_2__min) AS DOUBLE) AS EXT_SOURCE_2_grouped_by_NAME_EDUCATION_TYPE_and_CODE_GENDER_with_min_abs_diff,
    CAST(a.EXT_SOURCE_2 - g.EXT_SOURCE_2__avg AS DOUBLE) AS EXT_SOURCE_2_grouped_by_NAME_EDUCATION_TYPE_and_CODE_GENDER_with_mean_diff,
    CAST(abs(a.EXT_SOURCE_2 - g.EXT_SOURCE_2__avg) AS DOUBLE) AS EXT_SOURCE_2_grouped_by_NAME_EDUCATION_TYPE_and_CODE_GENDER_with_mean_abs_diff,
    CAST(a.EXT_SOURCE_2 - g.EXT_SOURCE_2__max AS DOUBLE) AS EXT_SOURCE_2_grouped_by_NAME_EDUCATION_TYPE_and_CODE_GENDER_with_max_diff,
    CAST(abs(a.EXT_SOURCE_2 - g.EXT_SOURCE_2__max) AS DOUBLE) AS EXT_SOURCE_2_grouped_by_NAME_EDUCATION_TYPE_and_CODE_GENDER_with_max_abs_diff,
    CAST(a.EXT_SOURCE_3 - g.EXT_SOURCE_3__min AS DOUBLE) AS EXT_SOURCE_3_grouped_by_NAME_EDUCATION_TYPE_and_CODE_GENDER_with_min_diff,
    CAST(abs(a.EXT_SOURCE_3 - g.EXT_SOURCE_3__min) AS DOUBLE) AS EXT_SOURCE_3_grouped_by_NAME_EDUCATION_TYPE_and_CODE_GENDER_with_min_abs_diff,
    CAST(a.EXT_SOURCE_3 - g.EXT_SOURCE_3__avg AS DOUBLE) AS EXT_SOURCE_3_grouped_by_NAME_EDUCATION_TYPE_and_CODE_GENDER_with_mean_diff,
    CAST(abs(a.EXT_SOURCE_3 - g.EXT_SOURCE_3__avg) AS DOUBLE) AS EXT_SOURCE_3_grouped_by_NAME_EDUCATION_TYPE_and_CODE_GENDER_with_mean_abs_diff,
    CAST(a.EXT_SOURCE_3 - g.EXT_SOURCE_3__max AS DOUBLE) AS EXT_SOURCE_3_grouped_by_NAME_EDUCATION_TYPE_and_CODE_GENDER_with_max_diff,
    CAST(abs(a.EXT_SOURCE_3 - g.EXT_SOURCE_3__max) AS DOUBLE) AS EXT_SOURCE_3_grouped_by_NAME_EDUCATION_TYPE_and_CODE_GENDER_with_max_abs_diff,
    CAST(a.OWN_CAR_AGE - g.OWN_CAR_AGE__min AS DOUBLE) AS OWN_CAR_AGE_grouped_by_NAME_EDUCATION_TYPE_and_CODE_GENDER_with_min_diff,
    CAST(abs(a.OWN_CAR_AGE - g.OWN_CAR_AGE__min) AS DOUBLE) AS OWN_CAR_AGE_grouped_by_NAME_EDUCATION_TYPE_and_CODE_GENDER_with_min_abs_diff,
    CAST(a.OWN_CAR_AGE - g.OWN_CAR_AGE__avg AS DOUBLE) AS OWN_CAR_AGE_grouped_by_NAME_EDUCATION_TYPE_and_CODE_GENDER_with_mean_diff,
    CAST(abs(a.OWN_CAR_AGE - g.OWN_CAR_AGE__avg) AS DOUBLE) AS OWN_CAR_AGE_grouped_by_NAME_EDUCATION_TYPE_and_CODE_GENDER_with_mean_abs_diff,
    CAST(a.OWN_CAR_AGE - g.OWN_CAR_AGE__max AS DOUBLE) AS OWN_CAR_AGE_grouped_by_NAME_EDUCATION_TYPE_and_CODE_GENDER_with_max_diff,
    CAST(abs(a.OWN_CAR_AGE - g.OWN_CAR_AGE__max) AS DOUBLE) AS OWN_CAR_AGE_grouped_by_NAME_EDUCATION_TYPE_and_CODE_GENDER_with_max_abs_diff,
    CAST(a.REGION_POPULATION_RELATIVE - g.REGION_POPULATION_RELATIVE__min AS DOUBLE) AS REGION_POPULATION_RELATIVE_grouped_by_NAME_EDUCATION_TYPE_and_CODE_GENDER_with_min_diff,
    CAST(abs(a.REGION_POPULATION_RELATIVE - g.REGION_POPULATION_RELATIVE__min) AS DOUBLE) AS REGION_POPULATION_RELATIVE_grouped_by_NAME_EDUCATION_TYPE_and_CODE_GENDER_with_min_abs_diff,
    CAST(a.REGION_POPULATION_RELATIVE - g.REGION_POPULATION_RELATIVE__avg AS DOUBLE) AS REGION_POPULATION_RELATIVE_grouped_by_NAME_EDUCATION_TYPE_and_CODE_GENDER_with_mean_diff,
    CAST(abs(a.REGION_POPULATION_RELATIVE - g.REGION_POPULATION_RELATIVE__avg) AS DOUBLE) AS REGION_POPULATION_RELATIVE_grouped_by_NAME_EDUCATION_TYPE_and_CODE_GENDER_with_mean_abs_diff,
    CAST(a.REGION_POPULATION_RELATIVE - g.REGION_POPULATION_RELATIVE__max AS DOUBLE) AS REGION_POPULATION_RELATIVE_grouped_by_NAME_EDUCATION_TYPE_and_CODE_GENDER_with_max_diff,
    CAST(abs(a.REGION_POPULATION_RELATIVE - g.REGION_POPULATION_RELATIVE__max) AS DOUBLE) AS REGION_POPULATION_RELATIVE_grouped_by_NAME_EDUCATION_TYPE_and_CODE_GENDER_with_max_abs_diff,
    CAST(a.DAYS_REGISTRATION - g.DAYS_REGISTRATION__min AS DOUBLE) AS DAYS_REGISTRATION_grouped_by_NAME_EDUCATION_TYPE_and_CODE_GENDER_with_min_diff,
    CAST(abs(a.DAYS_REGISTRATION - g.DAYS_REGISTRATION__min) AS DOUBLE) AS DAYS_REGISTRATION_grouped_by_NAME_EDUCATION_TYPE_and_CODE_GENDER_with_min_abs_diff,
    CAST(a.DAYS_REGISTRATION - g.DAYS_REGISTRATION__avg AS DOUBLE) AS DAYS_REGISTRATION_grouped_by_NAME_EDUCATION_TYPE_and_CODE_GENDER_with_mean_diff,
    CAST(abs(a.DAYS_REGISTRATION - g.DAYS_REGISTRATION__avg) AS DOUBLE) AS DAYS_REGISTRATION_grouped_by_NAME_EDUCATION_TYPE_and_CODE_GENDER_with_mean_abs_diff,
    CAST(a.DAYS_REGISTRATION - g.DAYS_REGISTRATION__max AS DOUBLE) AS DAYS_REGISTRATION_grouped_by_NAME_EDUCATION_TYPE_and_CODE_GENDER_with_max_diff,
    CAST(abs(a.DAYS_REGISTRATION - g.DAYS_REGISTRATION__max) AS DOUBLE) AS DAYS_REGISTRATION_grouped_by_NAME_EDUCATION_TYPE_and_CODE_GENDER_with_max_abs_diff,
    CAST(a.CNT_CHILDREN - g.CNT_CHILDREN__min AS DOUBLE) AS CNT_CHILDREN_grouped_by_NAME_EDUCATION_TYPE_and_CODE_GENDER_with_min_diff,
    CAST(abs(a.CNT_CHILDREN - g.CNT_CHILDREN__min) AS DOUBLE) AS CNT_CHILDREN_grouped_by_NAME_EDUCATION_TYPE_and_CODE_GENDER_with_min_abs_diff,
    CAST(a.CNT_CHILDREN - g.CNT_CHILDREN__avg AS DOUBLE) AS CNT_CHILDREN_grouped_by_NAME_EDUCATION_TYPE_and_CODE_GENDER_with_mean_diff,
    CAST(abs(a.CNT_CHILDREN - g.CNT_CHILDREN__avg) AS DOUBLE) AS CNT_CHILDREN_grouped_by_NAME_EDUCATION_TYPE_and_CODE_GENDER_with_mean_abs_diff,
    CAST(a.CNT_CHILDREN - g.CNT_CHILDREN__max AS DOUBLE) AS CNT_CHILDREN_grouped_by_NAME_EDUCATION_TYPE_and_CODE_GENDER_with_max_diff,
    CAST(abs(a.CNT_CHILDREN - g.CNT_CHILDREN__max) AS DOUBLE) AS CNT_CHILDREN_grouped_by_NAME_EDUCATION_TYPE_and_CODE_GENDER_with_max_abs_diff,
    CAST(a.CNT_FAM_MEMBERS - g.CNT_FAM_MEMBERS__min AS DOUBLE) AS CNT_FAM_MEMBERS_grouped_by_NAME_EDUCATION_TYPE_and_CODE_GENDER_with_min_diff,
    CAST(abs(a.CNT_FAM_MEMBERS - g.CNT_FAM_MEMBERS__min) AS DOUBLE) AS CNT_FAM_MEMBERS_grouped_by_NAME_EDUCATION_TYPE_and_CODE_GENDER_with_min_abs_diff,
    CAST(a.CNT_FAM_MEMBERS - g.CNT_FAM_MEMBERS__avg AS DOUBLE) AS CNT_FAM_MEMBERS_grouped_by_NAME_EDUCATION_TYPE_and_CODE_GENDER_with_mean_diff,
    CAST(abs(a.CNT_FAM_MEMBERS - g.CNT_FAM_MEMBERS__avg) AS DOUBLE) AS CNT_FAM_MEMBERS_grouped_by_NAME_EDUCATION_TYPE_and_CODE_GENDER_with_mean_abs_diff,
    CAST(a.CNT_FAM_MEMBERS - g.CNT_FAM_MEMBERS__max AS DOUBLE) AS CNT_FAM_MEMBERS_grouped_by_NAME_EDUCATION_TYPE_and_CODE_GENDER_with_max_diff,
    CAST(abs(a.CNT_FAM_MEMBERS - g.CNT_FAM_MEMBERS__max) AS DOUBLE) AS CNT_FAM_MEMBERS_grouped_by_NAME_EDUCATION_TYPE_and_CODE_GENDER_with_max_abs_diff,
    CAST(a.DAYS_ID_PUBLISH - g.DAYS_ID_PUBLISH__min AS DOUBLE) AS DAYS_ID_PUBLISH_grouped_by_NAME_EDUCATION_TYPE_and_CODE_GENDER_with_min_diff,
    CAST(abs(a.DAYS_ID_PUBLISH - g.DAYS_ID_PUBLISH__min) AS DOUBLE) AS DAYS_ID_PUBLISH_grouped_by_NAME_EDUCATION_TYPE_and_CODE_GENDER_with_min_abs_diff,
    CAST(a.DAYS_ID_PUBLISH - g.DAYS_ID_PUBLISH__avg AS DOUBLE) AS DAYS_ID_PUBLISH_grouped_by_NAME_EDUCATION_TYPE_and_CODE_GENDER_with_mean_diff,
    CAST(abs(a.DAYS_ID_PUBLISH - g.DAYS_ID_PUBLISH__avg) AS DOUBLE) AS DAYS_ID_PUBLISH_grouped_by_NAME_EDUCATION_TYPE_and_CODE_GENDER_with_mean_abs_diff,
    CAST(a.DAYS_ID_PUBLISH - g.DAYS_ID_PUBLISH__max AS DOUBLE) AS DAYS_ID_PUBLISH_grouped_by_NAME_EDUCATION_TYPE_and_CODE_GENDER_with_max_diff,
    CAST(abs(a.DAYS_ID_PUBLISH - g.DAYS_ID_PUBLISH__max) AS DOUBLE) AS DAYS_ID_PUBLISH_grouped_by_NAME_EDUCATION_TYPE_and_CODE_GENDER_with_max_abs_diff,
    CAST(a.DAYS_BIRTH - g.DAYS_BIRTH__min AS DOUBLE) AS DAYS_BIRTH_grouped_by_NAME_EDUCATION_TYPE_and_CODE_GENDER_with_min_diff,
    CAST(abs(a.DAYS_BIRTH - g.DAYS_BIRTH__min) AS DOUBLE) AS DAYS_BIRTH_grouped_by_NAME_EDUCATION_TYPE_and_CODE_GENDER_with_min_abs_diff,
    CAST(a.DAYS_BIRTH - g.DAYS_BIRTH__avg AS DOUBLE) AS DAYS_BIRTH_grouped_by_NAME_EDUCATION_TYPE_and_CODE_GENDER_with_mean_diff,
    CAST(abs(a.DAYS_BIRTH - g.DAYS_BIRTH__avg) AS DOUBLE) AS DAYS_BIRTH_grouped_by_NAME_EDUCATION_TYPE_and_CODE_GENDER_with_mean_abs_diff,
    CAST(a.DAYS_BIRTH - g.DAYS_BIRTH__max AS DOUBLE) AS DAYS_BIRTH_grouped_by_NAME_EDUCATION_TYPE_and_CODE_GENDER_with_max_diff,
    CAST(abs(a.DAYS_BIRTH - g.DAYS_BIRTH__max) AS DOUBLE) AS DAYS_BIRTH_grouped_by_NAME_EDUCATION_TYPE_and_CODE_GENDER_with_max_abs_diff,
    CAST(a.DAYS_EMPLOYED - g.DAYS_EMPLOYED__min AS DOUBLE) AS DAYS_EMPLOYED_grouped_by_NAME_EDUCATION_TYPE_and_CODE_GENDER_with_min_diff,
    CAST(abs(a.DAYS_EMPLOYED - g.DAYS_EMPLOYED__min) AS DOUBLE) AS DAYS_EMPLOYED_grouped_by_NAME_EDUCATION_TYPE_and_CODE_GENDER_with_min_abs_diff,
    CAST(a.DAYS_EMPLOYED - g.DAYS_EMPLOYED__avg AS DOUBLE) AS DAYS_EMPLOYED_grouped_by_NAME_EDUCATION_TYPE_and_CODE_GENDER_with_mean_diff,
    CAST(abs(a.DAYS_EMPLOYED - g.DAYS_EMPLOYED__avg) AS DOUBLE) AS DAYS_EMPLOYED_grouped_by_NAME_EDUCATION_TYPE_and_CODE_GENDER_with_mean_abs_diff,
    CAST(a.DAYS_EMPLOYED - g.DAYS_EMPLOYED__max AS DOUBLE) AS DAYS_EMPLOYED_grouped_by_NAME_EDUCATION_TYPE_and_CODE_GENDER_with_max_diff,
    CAST(abs(a.DAYS_EMPLOYED - g.DAYS_EMPLOYED__max) AS DOUBLE) AS DAYS_EMPLOYED_grouped_by_NAME_EDUCATION_TYPE_and_CODE_GENDER_with_max_abs_diff
  FROM a LEFT JOIN g ON a.NAME_EDUCATION_TYPE = g.NAME_EDUCATION_TYPE AND a.CODE_GENDER = g.CODE_GENDER
)
SELECT * FROM wide UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (SK_ID_CURR))))
