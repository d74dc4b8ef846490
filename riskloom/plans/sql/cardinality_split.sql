-- Discrete (fewer than 20 distinct values) or continuous, per application column.
WITH a AS (SELECT * FROM (SELECT * FROM application_train UNION ALL BY NAME SELECT * FROM application_test)),
d AS (
  SELECT 'NAME_CONTRACT_TYPE' AS column_name, count(DISTINCT NAME_CONTRACT_TYPE) AS n_distinct FROM a UNION ALL SELECT 'CODE_GENDER' AS column_name, count(DISTINCT CODE_GENDER) AS n_distinct FROM a UNION ALL SELECT 'FLAG_OWN_CAR' AS column_name, count(DISTINCT FLAG_OWN_CAR) AS n_distinct FROM a UNION ALL SELECT 'FLAG_OWN_REALTY' AS column_name, count(DISTINCT FLAG_OWN_REALTY) AS n_distinct FROM a UNION ALL SELECT 'CNT_CHILDREN' AS column_name, count(DISTINCT CNT_CHILDREN) AS n_distinct FROM a UNION ALL SELECT 'AMT_INCOME_TOTAL' AS column_name, count(DISTINCT AMT_INCOME_TOTAL) AS n_distinct FROM a UNION ALL SELECT 'AMT_CREDIT' AS column_name, count(DISTINCT AMT_CREDIT) AS n_distinct FROM a UNION ALL SELECT 'AMT_ANNUITY' AS column_name, count(DISTINCT AMT_ANNUITY) AS n_distinct FROM a UNION ALL SELECT 'AMT_GOODS_PRICE' AS column_name, count(DISTINCT AMT_GOODS_PRICE) AS n_distinct FROM a UNION ALL SELECT 'NAME_TYPE_SUITE' AS column_name, count(DISTINCT NAME_TYPE_SUITE) AS n_distinct FROM a UNION ALL SELECT 'NAME_INCOME_TYPE' AS column_name, count(DISTINCT NAME_INCOME_TYPE) AS n_distinct FROM a UNION ALL SELECT 'NAME_EDUCATION_TYPE' AS column_name, count(DISTINCT NAME_EDUCATION_TYPE) AS n_distinct FROM a UNION ALL SELECT 'NAME_FAMILY_STATUS' AS column_name, count(DISTINCT NAME_FAMILY_STATUS) AS n_distinct FROM a UNION ALL SELECT 'NAME_HOUSING_TYPE' AS column_name, count(DISTINCT NAME_HOUSING_TYPE) AS n_distinct FROM a UNION ALL SELECT 'REGION_POPULATION_RELATIVE' AS column_name, count(DISTINCT REGION_POPULATION_RELATIVE) AS n_distinct FROM a UNION ALL SELECT 'DAYS_BIRTH' AS column_name, count(DISTINCT DAYS_BIRTH) AS n_distinct FROM a UNION ALL SELECT 'DAYS_EMPLOYED' AS column_name, count(DISTINCT DAYS_EMPLOYED) AS n_distinct FROM a UNION ALL SELECT 'DAYS_REGISTRATION' AS column_name, count(DISTINCT DAYS_REGISTRATION) AS n_distinct FROM a UNION ALL SELECT 'DAYS_ID_PUBLISH' AS column_name, count(DISTINCT DAYS_ID_PUBLISH) AS n_distinct FROM a UNION ALL SELECT 'OWN_CAR_AGE' AS column_name, count(DISTINCT OWN_CAR_AGE) AS n_distinct FROM a UNION ALL SELECT 'FLAG_MOBIL' AS column_name, count(DISTINCT FLAG_MOBIL) AS n_distinct FROM a UNION ALL SELECT 'FLAG_EMP_PHONE' AS column_name, count(DISTINCT FLAG_EMP_PHONE) AS n_distinct FROM a UNION ALL SELECT 'FLAG_WORK_PHONE' AS column_name, count(DISTINCT FLAG_WORK_PHONE) AS n_distinct FROM a UNION ALL SELECT 'FLAG_CONT_MOBILE' AS column_name, count(DISTINCT FLAG_CONT_MOBILE) AS n_distinct FROM a UNION ALL SELECT 'FLAG_PHONE' AS column_name, count(DISTINCT FLAG_PHONE) AS n_distinct FROM a UNION ALL SELECT 'FLAG_EMAIL' AS column_name, count(DISTINCT FLAG_EMAIL) AS n_distinct FROM a UNION ALL SELECT 'OCCUPATION_TYPE' AS column_name, count(DISTINCT OCCUPATION_TYPE) AS n_distinct FROM a UNION ALL SELECT 'CNT_FAM_MEMBERS' AS column_name, count(DISTINCT CNT_FAM_MEMBERS) AS n_distinct FROM a UNION ALL SELECT 'REG_CITY_NOT_WORK_CITY' AS column_name, count(DISTINCT REG_CITY_NOT_WORK_CITY) AS n_distinct FROM a UNION ALL SELECT 'ORGANIZATION_TYPE' AS column_name, count(DISTINCT ORGANIZATION_TYPE) AS n_distinct FROM a UNION ALL SELECT 'EXT_SOURCE_1' AS column_name, count(DISTINCT EXT_SOURCE_1) AS n_distinct FROM a UNION ALL SELECT 'EXT_SOURCE_2' AS column_name, count(DISTINCT EXT_SOURCE_2) AS n_distinct FROM a UNION ALL SELECT 'EXT_SOURCE_3' AS column_name, count(DISTINCT EXT_SOURCE_3) AS n_distinct FROM a UNION ALL SELECT 'APARTMENTS_AVG' AS column_name, count(DISTINCT APARTMENTS_AVG) AS n_distinct FROM a UNION ALL SELECT 'BASEMENTAREA_AVG' AS column_name, count(DISTINCT BASEMENTAREA_AVG) AS n_distinct FROM a UNION ALL SELECT 'YEARS_BUILD_AVG' AS column_name, count(DISTINCT YEARS_BUILD_AVG) AS n_distinct FROM a UNION ALL SELECT 'ELEVATORS_AVG' AS column_name, count(DISTINCT ELEVATORS_AVG) AS n_distinct FROM a UNION ALL SELECT 'NONLIVINGAREA_AVG' AS column_name, count(DISTINCT NONLIVINGAREA_AVG) AS n_distinct FROM a UNION ALL SELECT 'OBS_30_CNT_SOCIAL_CIRCLE' AS column_name, count(DISTINCT OBS_30_CNT_SOCIAL_CIRCLE) AS n_distinct FROM a UNION ALL SELECT 'DEF_30_CNT_SOCIAL_CIRCLE' AS column_name, count(DISTINCT DEF_30_CNT_SOCIAL_CIRCLE) AS n_distinct FROM a UNION ALL SELECT 'OBS_60_CNT_SOCIAL_CIRCLE' AS column_name, count(DISTINCT OBS_60_CNT_SOCIAL_CIRCLE) AS n_distinct FROM a UNION ALL SELECT 'DEF_60_CNT_SOCIAL_CIRCLE' AS column_name, count(DISTINCT DEF_60_CNT_SOCIAL_CIRCLE) AS n_distinct FROM a UNION ALL SELECT 'DAYS_LAST_PHONE_CHANGE' AS column_name, count(DISTINCT DAYS_LAST_PHONE_CHANGE) AS n_distinct FROM a UNION ALL SELECT 'FLAG_DOCUMENT_2' AS column_name, count(DISTINCT FLAG_DOCUMENT_2) AS n_distinct FROM a UNION ALL SELECT 'FLAG_DOCUMENT_3' AS column_name, count(DISTINCT FLAG_DOCUMENT_3) AS n_distinct FROM a UNION ALL SELECT 'FLAG_DOCUMENT_4' AS column_name, count(DISTINCT FLAG_DOCUMENT_4) AS n_distinct FROM a UNION ALL SELECT 'FLAG_DOCUMENT_5' AS column_name, count(DISTINCT FLAG_DOCUMENT_5) AS n_distinct FROM a UNION ALL SELECT 'FLAG_DOCUMENT_6' AS column_name, count(DISTINCT FLAG_DOCUMENT_6) AS n_distinct FROM a UNION ALL SELECT 'FLAG_DOCUMENT_7' AS column_name, count(DISTINCT FLAG_DOCUMENT_7) AS n_distinct FROM a UNION ALL SELECT 'FLAG_DOCUMENT_8' AS column_name, count(DISTINCT FLAG_DOCUMENT_8) AS n_distinct FROM a UNION ALL SELECT 'FLAG_DOCUMENT_9' AS column_name, count(DISTINCT FLAG_DOCUMENT_9) AS n_distinct FROM a UNION ALL SELECT 'FLAG_DOCUMENT_10' AS column_name, count(DISTINCT FLAG_DOCUMENT_10) AS n_distinct FROM a UNION ALL SELECT 'FLAG_DOCUMENT_11' AS column_name, count(DISTINCT FLAG_DOCUMENT_11) AS n_distinct FROM a UNION ALL SELECT 'FLAG_DOCUMENT_12' AS column_name, count(DISTINCT FLAG_DOCUMENT_12) AS n_distinct FROM a UNION ALL SELECT 'FLAG_DOCUMENT_13' AS column_name, count(DISTINCT FLAG_DOCUMENT_13) AS n_distinct FROM a UNION ALL SELECT 'FLAG_DOCUMENT_14' AS column_name, count(DISTINCT FLAG_DOCUMENT_14) AS n_distinct FROM a UNION ALL SELECT 'FLAG_DOCUMENT_15' AS column_name, count(DISTINCT FLAG_DOCUMENT_15) AS n_distinct FROM a UNION ALL SELECT 'FLAG_DOCUMENT_16' AS column_name, count(DISTINCT FLAG_DOCUMENT_16) AS n_distinct FROM a UNION ALL SELECT 'FLAG_DOCUMENT_17' AS column_name, count(DISTINCT FLAG_DOCUMENT_17) AS n_distinct FROM a UNION ALL SELECT 'FLAG_DOCUMENT_18' AS column_name, count(DISTINCT FLAG_DOCUMENT_18) AS n_distinct FROM a UNION ALL SELECT 'FLAG_DOCUMENT_19' AS column_name, count(DISTINCT FLAG_DOCUMENT_19) AS n_distinct FROM a UNION ALL SELECT 'FLAG_DOCUMENT_20' AS column_name, count(DISTINCT FLAG_DOCUMENT_20) AS n_distinct FROM a UNION ALL SELECT 'FLAG_DOCUMENT_21' AS column_name, count(DISTINCT FLAG_DOCUMENT_21) AS n_distinct FROM a UNION ALL SELECT 'AMT_REQ_CREDIT_BUREAU_YEAR' AS column_name, count(DISTINCT AMT_REQ_CREDIT_BUREAU_YEAR) AS n_distinct FROM a
)
SELECT column_name, n_distinct, CASE WHEN n_distinct < 20 THEN 'discrete' ELSE 'continuous' END AS kind FROM d
