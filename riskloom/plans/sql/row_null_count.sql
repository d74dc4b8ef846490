-- Missing cells per applicant over every column but the key and the label.
SELECT SK_ID_CURR, CAST(CAST(NAME_CONTRACT_TYPE IS NULL AS INTEGER) + CAST(CODE_GENDER IS NULL AS INTEGER) + CAST(FLAG_OWN_CAR IS NULL AS INTEGER) + CAST(FLAG_OWN_REALTY IS NULL AS INTEGER) + CAST(CNT_CHILDREN IS NULL AS INTEGER) + CAST(AMT_INCOME_TOTAL IS NULL AS INTEGER) + CAST(AMT_CREDIT IS NULL AS INTEGER) + CAST(AMT_ANNUITY IS NULL AS INTEGER) + CAST(AMT_GOODS_PRICE IS NULL AS INTEGER) + CAST(NAME_TYPE_SUITE IS NULL AS INTEGER) + CAST(NAME_INCOME_TYPE IS NULL AS INTEGER) + CAST(NAME_EDUCATION_TYPE IS NULL AS INTEGER) + CAST(NAME_FAMILY_STATUS IS NULL AS INTEGER) + CAST(NAME_HOUSING_TYPE IS NULL AS INTEGER) + CAST(REGION_POPULATION_RELATIVE IS NULL AS INTEGER) + CAST(DAYS_BIRTH IS NULL AS INTEGER) + CAST(DAYS_EMPLOYED IS NULL AS INTEGER) + CAST(DAYS_REGISTRATION IS NULL AS INTEGER) + CAST(DAYS_ID_PUBLISH IS NULL AS INTEGER) + CAST(OWN_CAR_AGE IS NULL AS INTEGER) + CAST(FLAG_MOBIL IS NULL AS INTEGER) + CAST(FLAG_EMP_PHONE IS NULL AS INTEGER) + CAST(FLAG_WORK_PHONE IS NULL AS INTEGER) + CAST(FLAG_CONT_MOBILE IS NULL AS INTEGER) + CAST(FLAG_PHONE IS NULL AS INTEGER) + CAST(FLAG_EMAIL IS NULL AS INTEGER) + CAST(OCCUPATION_TYPE IS NULL AS INTEGER) + CAST(CNT_FAM_MEMBERS IS NULL AS INTEGER) + CAST(REG_CITY_NOT_WORK_CITY IS NULL AS INTEGER) + CAST(ORGANIZATION_TYPE IS NULL AS INTEGER) + CAST(EXT_SOURCE_1 IS NULL AS INTEGER) + CAST(EXT_SOURCE_2 IS NULL AS INTEGER) + CAST(EXT_SOURCE_3 IS NULL AS INTEGER) + CAST(APARTMENTS_AVG IS NULL AS INTEGER) + CAST(BASEMENTAREA_AVG IS NULL AS INTEGER) + CAST(YEARS_BUILD_AVG IS NULL AS INTEGER) + CAST(ELEVATORS_AVG IS NULL AS INTEGER) + CAST(NONLIVINGAREA_AVG IS NULL AS INTEGER) + CAST(OBS_30_CNT_SOCIAL_CIRCLE IS NULL AS INTEGER) + CAST(DEF_30_CNT_SOCIAL_CIRCLE IS NULL AS INTEGER) + CAST(OBS_60_CNT_SOCIAL_CIRCLE IS NULL AS INTEGER) + CAST(DEF_60_CNT_SOCIAL_CIRCLE IS NULL AS INTEGER) + CAST(DAYS_LAST_PHONE_CHANGE IS NULL AS INTEGER) + CAST(FLAG_DOCUMENT_2 IS NULL AS INTEGER) + CAST(FLAG_DOCUMENT_3 IS NULL AS INTEGER) + CAST(FLAG_DOCUMENT_4 IS NULL AS INTEGER) + CAST(FLAG_DOCUMENT_5 IS NULL AS INTEGER) + CAST(FLAG_DOCUMENT_6 IS NULL AS INTEGER) + CAST(FLAG_DOCUMENT_7 IS NULL AS INTEGER) + CAST(FLAG_DOCUMENT_8 IS NULL AS INTEGER) + CAST(FLAG_DOCUMENT_9 IS NULL AS INTEGER) + CAST(FLAG_DOCUMENT_10 IS NULL AS INTEGER) + CAST(FLAG_DOCUMENT_11 IS NULL AS INTEGER) + CAST(FLAG_DOCUMENT_12 IS NULL AS INTEGER) + CAST(FLAG_DOCUMENT_13 IS NULL AS INTEGER) + CAST(FLAG_DOCUMENT_14 IS NULL AS INTEGER) + CAST(FLAG_DOCUMENT_15 IS NULL AS INTEGER) + CAST(FLAG_DOCUMENT_16 IS NULL AS INTEGER) + CAST(FLAG_DOCUMENT_17 IS NULL AS INTEGER) + CAST(FLAG_DOCUMENT_18 IS NULL AS INTEGER) + CAST(FLAG_DOCUMENT_19 IS NULL AS INTEGER) + CAST(FLAG_DOCUMENT_20 IS NULL AS INTEGER) + CAST(FLAG_DOCUMENT_21 IS NULL AS INTEGER) + CAST(AMT_REQ_CREDIT_BUREAU_YEAR IS NULL AS INTEGER) AS INTEGER) AS n_null
FROM (SELECT * FROM application_train UNION ALL BY NAME SELECT * FROM application_test)
