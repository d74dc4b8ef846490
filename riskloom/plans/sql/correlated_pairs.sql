-- Each feature's strongest partner with 0.9 < |corr| < 1.
WITH l AS (SELECT SK_ID_CURR, 'TARGET' AS f, CAST(TARGET AS DOUBLE) AS v FROM application_train WHERE TARGET IS NOT NULL UNION ALL SELECT SK_ID_CURR, 'CNT_CHILDREN' AS f, CAST(CNT_CHILDREN AS DOUBLE) AS v FROM application_train WHERE CNT_CHILDREN IS NOT NULL UNION ALL SELECT SK_ID_CURR, 'AMT_INCOME_TOTAL' AS f, CAST(AMT_INCOME_TOTAL AS DOUBLE) AS v FROM application_train WHERE AMT_INCOME_TOTAL IS NOT NULL UNION ALL SELECT SK_ID_CURR, 'AMT_CREDIT' AS f, CAST(AMT_CREDIT AS DOUBLE) AS v FROM application_train WHERE AMT_CREDIT IS NOT NULL UNION ALL SELECT SK_ID_CURR, 'AMT_ANNUITY' AS f, CAST(AMT_ANNUITY AS DOUBLE) AS v FROM application_train WHERE AMT_ANNUITY IS NOT NULL UNION ALL SELECT SK_ID_CURR, 'AMT_GOODS_PRICE' AS f, CAST(AMT_GOODS_PRICE AS DOUBLE) AS v FROM application_train WHERE AMT_GOODS_PRICE IS NOT NULL UNION ALL SELECT SK_ID_CURR, 'REGION_POPULATION_RELATIVE' AS f, CAST(REGION_POPULATION_RELATIVE AS DOUBLE) AS v FROM application_train WHERE REGION_POPULATION_RELATIVE IS NOT NULL UNION ALL SELECT SK_ID_CURR, 'DAYS_BIRTH' AS f, CAST(DAYS_BIRTH AS DOUBLE) AS v FROM application_train WHERE DAYS_BIRTH IS NOT NULL UNION ALL SELECT SK_ID_CURR, 'DAYS_EMPLOYED' AS f, CAST(DAYS_EMPLOYED AS DOUBLE) AS v FROM application_train WHERE DAYS_EMPLOYED IS NOT NULL UNION ALL SELECT SK_ID_CURR, 'DAYS_REGISTRATION' AS f, CAST(DAYS_REGISTRATION AS DOUBLE) AS v FROM application_train WHERE DAYS_REGISTRATION IS NOT NULL UNION ALL SELECT SK_ID_CURR, 'DAYS_ID_PUBLISH' AS f, CAST(DAYS_ID_PUBLISH AS DOUBLE) AS v FROM application_train WHERE DAYS_ID_PUBLISH IS NOT NULL UNION ALL SELECT SK_ID_CURR, 'OWN_CAR_AGE' AS f, CAST(OWN_CAR_AGE AS DOUBLE) AS v FROM application_train WHERE OWN_CAR_AGE IS NOT NULL UNION ALL SELECT SK_ID_CURR, 'FLAG_MOBIL' AS f, CAST(FLAG_MOBIL AS DOUBLE) AS v FROM application_train WHERE FLAG_MOBIL IS NOT NULL UNION ALL SELECT SK_ID_CURR, 'FLAG_EMP_PHONE' AS f, CAST(FLAG_EMP_PHONE AS DOUBLE) AS v FROM application_train WHERE FLAG_EMP_PHONE IS NOT NULL UNION ALL SELECT SK_ID_CURR, 'FLAG_WORK_PHONE' AS f, CAST(FLAG_WORK_PHONE AS DOUBLE) AS v FROM application_train WHERE FLAG_WORK_PHONE IS NOT NULL UNION ALL SELECT SK_ID_CURR, 'FLAG_CONT_MOBILE' AS f, CAST(FLAG_CONT_MOBILE AS DOUBLE) AS v FROM application_train WHERE FLAG_CONT_MOBILE IS NOT NULL UNION ALL SELECT SK_ID_CURR, 'FLAG_PHONE' AS f, CAST(FLAG_PHONE AS DOUBLE) AS v FROM application_train WHERE FLAG_PHONE IS NOT NULL UNION ALL SELECT SK_ID_CURR, 'FLAG_EMAIL' AS f, CAST(FLAG_EMAIL AS DOUBLE) AS v FROM application_train WHERE FLAG_EMAIL IS NOT NULL UNION ALL SELECT SK_ID_CURR, 'CNT_FAM_MEMBERS' AS f, CAST(CNT_FAM_MEMBERS AS DOUBLE) AS v FROM application_train WHERE CNT_FAM_MEMBERS IS NOT NULL UNION ALL SELECT SK_ID_CURR, 'REG_CITY_NOT_WORK_CITY' AS f, CAST(REG_CITY_NOT_WORK_CITY AS DOUBLE) AS v FROM application_train WHERE REG_CITY_NOT_WORK_CITY IS NOT NULL UNION ALL SELECT SK_ID_CURR, 'EXT_SOURCE_1' AS f, CAST(EXT_SOURCE_1 AS DOUBLE) AS v FROM application_train WHERE EXT_SOURCE_1 IS NOT NULL UNION ALL SELECT SK_ID_CURR, 'EXT_SOURCE_2' AS f, CAST(EXT_SOURCE_2 AS DOUBLE) AS v FROM application_train WHERE EXT_SOURCE_2 IS NOT NULL UNION ALL SELECT SK_ID_CURR, 'EXT_SOURCE_3' AS f, CAST(EXT_SOURCE_3 AS DOUBLE) AS v FROM application_train WHERE EXT_SOURCE_3 IS NOT NULL UNION ALL SELECT SK_ID_CURR, 'APARTMENTS_AVG' AS f, CAST(APARTMENTS_AVG AS DOUBLE) AS v FROM application_train WHERE APARTMENTS_AVG IS NOT NULL UNION ALL SELECT SK_ID_CURR, 'BASEMENTAREA_AVG' AS f, CAST(BASEMENTAREA_AVG AS DOUBLE) AS v FROM application_train WHERE BASEMENTAREA_AVG IS NOT NULL UNION ALL SELECT SK_ID_CURR, 'YEARS_BUILD_AVG' AS f, CAST(YEARS_BUILD_AVG AS DOUBLE) AS v FROM application_train WHERE YEARS_BUILD_AVG IS NOT NULL UNION ALL SELECT SK_ID_CURR, 'ELEVATORS_AVG' AS f, CAST(ELEVATORS_AVG AS DOUBLE) AS v FROM application_train WHERE ELEVATORS_AVG IS NOT NULL UNION ALL SELECT SK_ID_CURR, 'NONLIVINGAREA_AVG' AS f, CAST(NONLIVINGAREA_AVG AS DOUBLE) AS v FROM application_train WHERE NONLIVINGAREA_AVG IS NOT NULL UNION ALL SELECT SK_ID_CURR, 'OBS_30_CNT_SOCIAL_CIRCLE' AS f, CAST(OBS_30_CNT_SOCIAL_CIRCLE AS DOUBLE) AS v FROM application_train WHERE OBS_30_CNT_SOCIAL_CIRCLE IS NOT NULL UNION ALL SELECT SK_ID_CURR, 'DEF_30_CNT_SOCIAL_CIRCLE' AS f, CAST(DEF_30_CNT_SOCIAL_CIRCLE AS DOUBLE) AS v FROM application_train WHERE DEF_30_CNT_SOCIAL_CIRCLE IS NOT NULL UNION ALL SELECT SK_ID_CURR, 'OBS_60_CNT_SOCIAL_CIRCLE' AS f, CAST(OBS_60_CNT_SOCIAL_CIRCLE AS DOUBLE) AS v FROM application_train WHERE OBS_60_CNT_SOCIAL_CIRCLE IS NOT NULL UNION ALL SELECT SK_ID_CURR, 'DEF_60_CNT_SOCIAL_CIRCLE' AS f, CAST(DEF_60_CNT_SOCIAL_CIRCLE AS DOUBLE) AS v FROM application_train WHERE DEF_60_CNT_SOCIAL_CIRCLE IS NOT NULL UNION ALL SELECT SK_ID_CURR, 'DAYS_LAST_PHONE_CHANGE' AS f, CAST(DAYS_LAST_PHONE_CHANGE AS DOUBLE) AS v FROM application_train WHERE DAYS_LAST_PHONE_CHANGE IS NOT NULL UNION ALL SELECT SK_ID_CURR, 'FLAG_DOCUMENT_2' AS f, CAST(FLAG_DOCUMENT_2 AS DOUBLE) AS v FROM application_train WHERE FLAG_DOCUMENT_2 IS NOT NULL UNION ALL SELECT SK_ID_CURR, 'FLAG_DOCUMENT_3' AS f, CAST(FLAG_DOCUMENT_3 AS DOUBLE) AS v FROM application_train WHERE FLAG_DOCUMENT_3 IS NOT NULL UNION ALL SELECT SK_ID_CURR, 'FLAG_DOCUMENT_4' AS f, CAST(FLAG_DOCUMENT_4 AS DOUBLE) AS v FROM application_train WHERE FLAG_DOCUMENT_4 IS NOT NULL UNION ALL SELECT SK_ID_CURR, 'FLAG_DOCUMENT_5' AS f, CAST(FLAG_DOCUMENT_5 AS DOUBLE) AS v FROM application_train WHERE FLAG_DOCUMENT_5 IS NOT NULL UNION ALL SELECT SK_ID_CURR, 'FLAG_DOCUMENT_6' AS f, CAST(FLAG_DOCUMENT_6 AS DOUBLE) AS v FROM application_train WHERE FLAG_DOCUMENT_6 IS NOT NULL UNION ALL SELECT SK_ID_CURR, 'FLAG_DOCUMENT_7' AS f, CAST(FLAG_DOCUMENT_7 AS DOUBLE) AS v FROM application_train WHERE FLAG_DOCUMENT_7 IS NOT NULL UNION ALL SELECT SK_ID_CURR, 'FLAG_DOCUMENT_8' AS f, CAST(FLAG_DOCUMENT_8 AS DOUBLE) AS v FROM application_train WHERE FLAG_DOCUMENT_8 IS NOT NULL UNION ALL SELECT SK_ID_CURR, 'FLAG_DOCUMENT_9' AS f, CAST(FLAG_DOCUMENT_9 AS DOUBLE) AS v FROM application_train WHERE FLAG_DOCUMENT_9 IS NOT NULL UNION ALL SELECT SK_ID_CURR, 'FLAG_DOCUMENT_10' AS f, CAST(FLAG_DOCUMENT_10 AS DOUBLE) AS v FROM application_train WHERE FLAG_DOCUMENT_10 IS NOT NULL UNION ALL SELECT SK_ID_CURR, 'FLAG_DOCUMENT_11' AS f, CAST(FLAG_DOCUMENT_11 AS DOUBLE) AS v FROM application_train WHERE FLAG_DOCUMENT_11 IS NOT NULL UNION ALL SELECT SK_ID_CURR, 'FLAG_DOCUMENT_12' AS f, CAST(FLAG_DOCUMENT_12 AS DOUBLE) AS v FROM application_train WHERE FLAG_DOCUMENT_12 IS NOT NULL UNION ALL SELECT SK_ID_CURR, 'FLAG_DOCUMENT_13' AS f, CAST(FLAG_DOCUMENT_13 AS DOUBLE) AS v FROM application_train WHERE FLAG_DOCUMENT_13 IS NOT NULL UNION ALL SELECT SK_ID_CURR, 'FLAG_DOCUMENT_14' AS f, CAST(FLAG_DOCUMENT_14 AS DOUBLE) AS v FROM application_train WHERE FLAG_DOCUMENT_14 IS NOT NULL UNION ALL SELECT SK_ID_CURR, 'FLAG_DOCUMENT_15' AS f, CAST(FLAG_DOCUMENT_15 AS DOUBLE) AS v FROM application_train WHERE FLAG_DOCUMENT_15 IS NOT NULL UNION ALL SELECT SK_ID_CURR, 'FLAG_DOCUMENT_16' AS f, CAST(FLAG_DOCUMENT_16 AS DOUBLE) AS v FROM application_train WHERE FLAG_DOCUMENT_16 IS NOT NULL UNION ALL SELECT SK_ID_CURR, 'FLAG_DOCUMENT_17' AS f, CAST(FLAG_DOCUMENT_17 AS DOUBLE) AS v FROM application_train WHERE FLAG_DOCUMENT_17 IS NOT NULL UNION ALL SELECT SK_ID_CURR, 'FLAG_DOCUMENT_18' AS f, CAST(FLAG_DOCUMENT_18 AS DOUBLE) AS v FROM application_train WHERE FLAG_DOCUMENT_18 IS NOT NULL UNION ALL SELECT SK_ID_CURR, 'FLAG_DOCUMENT_19' AS f, CAST(FLAG_DOCUMENT_19 AS DOUBLE) AS v FROM application_train WHERE FLAG_DOCUMENT_19 IS NOT NULL UNION ALL SELECT SK_ID_CURR, 'FLAG_DOCUMENT_20' AS f, CAST(FLAG_DOCUMENT_20 AS DOUBLE) AS v FROM application_train WHERE FLAG_DOCUMENT_20 IS NOT NULL UNION ALL SELECT SK_ID_CURR, 'FLAG_DOCUMENT_21' AS f, CAST(FLAG_DOCUMENT_21 AS DOUBLE) AS v FROM application_train WHERE FLAG_DOCUMENT_21 IS NOT NULL UNION ALL SELECT SK_ID_CURR, 'AMT_REQ_CREDIT_BUREAU_YEAR' AS f, CAST(AMT_REQ_CREDIT_BUREAU_YEAR AS DOUBLE) AS v FROM application_train WHERE AMT_REQ_CREDIT_BUREAU_YEAR IS NOT NULL),
p AS (
  SELECT a.f AS feature_a, b.f AS feature_b, count(*) AS n,
    CASE WHEN count(*) >= 2 AND var_pop(a.v) > 0 AND var_pop(b.v) > 0 THEN corr(a.v, b.v) END AS corr
  FROM l a JOIN l b ON a.SK_ID_CURR = b.SK_ID_CURR AND a.f <> b.f
  GROUP BY a.f, b.f
),
pairs AS (
  SELECT feature, partner, corr FROM (
    SELECT feature_a AS feature, feature_b AS partner, corr,
      row_number() OVER (PARTITION BY feature_a ORDER BY round(abs(corr), 12) DESC, feature_b) AS r
    FROM p WHERE abs(corr) > 0.9 AND abs(corr) < 1) WHERE r = 1
)
SELECT * FROM pairs
