-- Labelled applicants ordered by their number of present cells.
WITH c AS (SELECT SK_ID_CURR, CAST(CAST(SK_ID_CURR IS NOT NULL AS INTEGER) + CAST(TARGET IS NOT NULL AS INTEGER) + CAST(NAME_CONTRACT_TYPE IS NOT NULL AS INTEGER) + CAST(CODE_GENDER IS NOT NULL AS INTEGER) + CAST(FLAG_OWN_CAR IS NOT NULL AS INTEGER) + CAST(FLAG_OWN_REALTY IS NOT NULL AS INTEGER) + CAST(CNT_CHILDREN IS NOT NULL AS INTEGER) + CAST(AMT_INCOME_TOTAL IS NOT NULL AS INTEGER) + CAST(AMT_CREDIT IS NOT NULL AS INTEGER) + CAST(AMT_ANNUITY IS NOT NULL AS INTEGER) + CAST(AMT_GOODS_PRICE IS NOT NULL AS INTEGER) + CAST(NAME_TYPE_SUITE IS NOT NULL AS INTEGER) + CAST(NAME_INCOME_TYPE IS NOT NULL AS INTEGER) + CAST(NAME_EDUCATION_TYPE IS NOT NULL AS INTEGER) + CAST(NAME_FAMILY_STATUS IS NOT NULL AS INTEGER) + CAST(NAME_HOUSING_TYPE IS NOT NULL AS INTEGER) + CAST(REGION_POPULATION_RELATIVE IS NOT NULL AS INTEGER) + CAST(DAYS_BIRTH IS NOT NULL AS INTEGER) + CAST(DAYS_EMPLOYED IS NOT NULL AS INTEGER) + CAST(DAYS_REGISTRATION IS NOT NULL AS INTEGER) + CAST(DAYS_ID_PUBLISH IS NOT NULL AS INTEGER) + CAST(OWN_CAR_AGE IS NOT NULL AS INTEGER) + CAST(FLAG_MOBIL IS NOT NULL AS INTEGER) + CAST(FLAG_EMP_PHONE IS NOT NULL AS INTEGER) + CAST(FLAG_WORK_PHONE IS NOT NULL AS INTEGER) + CAST(FLAG_CONT_MOBILE IS NOT NULL AS INTEGER) + CAST(FLAG_PHONE IS NOT NULL AS INTEGER) + CAST(FLAG_EMAIL IS NOT NULL AS INTEGER) + CAST(OCCUPATION_TYPE IS NOT NULL AS INTEGER) + CAST(CNT_FAM_MEMBERS IS NOT NULL AS INTEGER) + CAST(REG_CITY_NOT_WORK_CITY IS NOT NULL AS INTEGER) + CAST(ORGANIZATION_TYPE IS NOT NULL AS INTEGER) + CAST(EXT_SOURCE_1 IS NOT NULL AS INTEGER) + CAST(EXT_SOURCE_2 IS NOT NULL AS INTEGER) + CAST(EXT_SOURCE_3 IS NOT NULL AS INTEGER) + CAST(APARTMENTS_AVG IS NOT NULL AS INTEGER) + CAST(BASEMENTAREA_AVG IS NOT NULL AS INTEGER) + CAST(YEARS_BUILD_AVG IS NOT NULL AS INTEGER) + CAST(ELEVATORS_AVG IS NOT NULL AS INTEGER) + CAST(NONLIVINGAREA_AVG IS NOT NULL AS INTEGER) + CAST(OBS_30_CNT_SOCIAL_CIRCLE IS NOT NULL AS INTEGER) + CAST(DEF_30_CNT_SOCIAL_CIRCLE IS NOT NULL AS INTEGER) + CAST(OBS_60_CNT_SOCIAL_CIRCLE IS NOT NULL AS INTEGER) + CAST(DEF_60_CNT_SOCIAL_CIRCLE IS NOT NULL AS INTEGER) + CAST(DAYS_LAST_PHONE_CHANGE IS NOT NULL AS INTEGER) + CAST(FLAG_DOCUMENT_2 IS NOT NULL AS INTEGER) + CAST(FLAG_DOCUMENT_3 IS NOT NULL AS INTEGER) + CAST(FLAG_DOCUMENT_4 IS NOT NULL AS INTEGER) + CAST(FLAG_DOCUMENT_5 IS NOT NULL AS INTEGER) + CAST(FLAG_DOCUMENT_6 IS NOT NULL AS INTEGER) + CAST(FLAG_DOCUMENT_7 IS NOT NULL AS INTEGER) + CAST(FLAG_DOCUMENT_8 IS NOT NULL AS INTEGER) + CAST(FLAG_DOCUMENT_9 IS NOT NULL AS INTEGER) + CAST(FLAG_DOCUMENT_10 IS NOT NULL AS INTEGER) + CAST(FLAG_DOCUMENT_11 IS NOT NULL AS INTEGER) + CAST(FLAG_DOCUMENT_12 IS NOT NULL AS INTEGER) + CAST(FLAG_DOCUMENT_13 IS NOT NULL AS INTEGER) + CAST(FLAG_DOCUMENT_14 IS NOT NULL AS INTEGER) + CAST(FLAG_DOCUMENT_15 IS NOT NULL AS INTEGER) + CAST(FLAG_DOCUMENT_16 IS NOT NULL AS INTEGER) + CAST(FLAG_DOCUMENT_17 IS NOT NULL AS INTEGER) + CAST(FLAG_DOCUMENT_18 IS NOT NULL AS INTEGER) + CAST(FLAG_DOCUMENT_19 IS NOT NULL AS INTEGER) + CAST(FLAG_DOCUMENT_20 IS NOT NULL AS INTEGER) + CAST(FLAG_DOCUMENT_21 IS NOT NULL AS INTEGER) + CAST(AMT_REQ_CREDIT_BUREAU_YEAR IS NOT NULL AS INTEGER) AS INTEGER) AS n_present FROM application_train)
SELECT SK_ID_CURR, n_present, row_number() OVER (ORDER BY n_present DESC, SK_ID_CURR) AS rank FROM c
