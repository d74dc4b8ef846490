-- ln(1 + x) of every strictly positive numeric application column whose maximum exceeds 100.
WITH a AS (SELECT SK_ID_CURR, CAST(CNT_CHILDREN AS DOUBLE) AS CNT_CHILDREN, CAST(AMT_INCOME_TOTAL AS DOUBLE) AS AMT_INCOME_TOTAL, CAST(AMT_CREDIT AS DOUBLE) AS AMT_CREDIT, CAST(AMT_ANNUITY AS DOUBLE) AS AMT_ANNUITY, CAST(AMT_GOODS_PRICE AS DOUBLE) AS AMT_GOODS_PRICE, CAST(REGION_POPULATION_RELATIVE AS DOUBLE) AS REGION_POPULATION_RELATIVE, CAST(DAYS_BIRTH AS DOUBLE) AS DAYS_BIRTH, CAST(DAYS_EMPLOYED AS DOUBLE) AS DAYS_EMPLOYED, CAST(DAYS_REGISTRATION AS DOUBLE) AS DAYS_REGISTRATION, CAST(DAYS_ID_PUBLISH AS DOUBLE) AS DAYS_ID_PUBLISH, CAST(OWN_CAR_AGE AS DOUBLE) AS OWN_CAR_AGE, CAST(FLAG_MOBIL AS DOUBLE) AS FLAG_MOBIL, CAST(FLAG_EMP_PHONE AS DOUBLE) AS FLAG_EMP_PHONE, CAST(FLAG_WORK_PHONE AS DOUBLE) AS FLAG_WORK_PHONE, CAST(FLAG_CONT_MOBILE AS DOUBLE) AS FLAG_CONT_MOBILE, CAST(FLAG_PHONE AS DOUBLE) AS FLAG_PHONE, CAST(FLAG_EMAIL AS DOUBLE) AS FLAG_EMAIL, CAST(CNT_FAM_MEMBERS AS DOUBLE) AS CNT_FAM_MEMBERS, CAST(REG_CITY_NOT_WORK_CITY AS DOUBLE) AS REG_CITY_NOT_WORK_CITY, CAST(EXT_SOURCE_1 AS DOUBLE) AS EXT_SOURCE_1, CAST(EXT_SOURCE_2 AS DOUBLE) AS EXT_SOURCE_2, CAST(EXT_SOURCE_3 AS DOUBLE) AS EXT_SOURCE_3, CAST(APARTMENTS_AVG AS DOUBLE) AS APARTMENTS_AVG, CAST(BASEMENTAREA_AVG AS DOUBLE) AS BASEMENTAREA_AVG, CAST(YEARS_BUILD_AVG AS DOUBLE) AS YEARS_BUILD_AVG, CAST(ELEVATORS_AVG AS DOUBLE) AS ELEVATORS_AVG, CAST(NONLIVINGAREA_AVG AS DOUBLE) AS NONLIVINGAREA_AVG, CAST(OBS_30_CNT_SOCIAL_CIRCLE AS DOUBLE) AS OBS_30_CNT_SOCIAL_CIRCLE, CAST(DEF_30_CNT_SOCIAL_CIRCLE AS DOUBLE) AS DEF_30_CNT_SOCIAL_CIRCLE, CAST(OBS_60_CNT_SOCIAL_CIRCLE AS DOUBLE) AS OBS_60_CNT_SOCIAL_CIRCLE, CAST(DEF_60_CNT_SOCIAL_CIRCLE AS DOUBLE) AS DEF_60_CNT_SOCIAL_CIRCLE, CAST(DAYS_LAST_PHONE_CHANGE AS DOUBLE) AS DAYS_LAST_PHONE_CHANGE, CAST(FLAG_DOCUMENT_2 AS DOUBLE) AS FLAG_DOCUMENT_2, CAST(FLAG_DOCUMENT_3 AS DOUBLE) AS FLAG_DOCUMENT_3, CAST(FLAG_DOCUMENT_4 AS DOUBLE) AS FLAG_DOCUMENT_4, CAST(FLAG_DOCUMENT_5 AS DOUBLE) AS FLAG_DOCUMENT_5, CAST(FLAG_DOCUMENT_6 AS DOUBLE) AS FLAG_DOCUMENT_6, CAST(FLAG_DOCUMENT_7 AS DOUBLE) AS FLAG_DOCUMENT_7, CAST(FLAG_DOCUMENT_8 AS DOUBLE) AS FLAG_DOCUMENT_8, CAST(FLAG_DOCUMENT_9 AS DOUBLE) AS FLAG_DOCUMENT_9, CAST(FLAG_DOCUMENT_10 AS DOUBLE) AS FLAG_DOCUMENT_10, CAST(FLAG_DOCUMENT_11 AS DOUBLE) AS FLAG_DOCUMENT_11, CAST(FLAG_DOCUMENT_12 AS DOUBLE) AS FLAG_DOCUMENT_12, CAST(FLAG_DOCUMENT_13 AS DOUBLE) AS FLAG_DOCUMENT_13, CAST(FLAG_DOCUMENT_14 AS DOUBLE) AS FLAG_DOCUMENT_14, CAST(FLAG_DOCUMENT_15 AS DOUBLE) AS FLAG_DOCUMENT_15, CAST(FLAG_DOCUMENT_16 AS DOUBLE) AS FLAG_DOCUMENT_16, CAST(FLAG_DOCUMENT_17 AS DOUBLE) AS FLAG_DOCUMENT_17, CAST(FLAG_DOCUMENT_18 AS DOUBLE) AS FLAG_DOCUMENT_18, CAST(FLAG_DOCUMENT_19 AS DOUBLE) AS FLAG_DOCUMENT_19, CAST(FLAG_DOCUMENT_20 AS DOUBLE) AS FLAG_DOCUMENT_20, CAST(FLAG_DOCUMENT_21 AS DOUBLE) AS FLAG_DOCUMENT_21, CAST(AMT_REQ_CREDIT_BUREAU_YEAR AS DOUBLE) AS AMT_REQ_CREDIT_BUREAU_YEAR FROM (SELECT * FROM application_train UNION ALL BY NAME SELECT * FROM application_test)),
l AS (SELECT * FROM a UNPIVOT INCLUDE NULLS (x FOR src IN (COLUMNS(* EXCLUDE (SK_ID_CURR))))),
chosen AS (SELECT src FROM l GROUP BY src HAVING min(x) > 0 AND max(x) > 100)
SELECT l.SK_ID_CURR, 'log_' || l.src AS column_name, ln(1 + l.x) AS value
FROM l JOIN chosen USING (src)
