-- Present values and completeness of every column of the labelled applications.
WITH c AS (SELECT * FROM application_train),
p AS (SELECT * FROM (VALUES
  ('SK_ID_CURR', 1),('TARGET', 2),('NAME_CONTRACT_TYPE', 3),('CODE_GENDER', 4),('FLAG_OWN_CAR', 5),('FLAG_OWN_REALTY', 6),('CNT_CHILDREN', 7),('AMT_INCOME_TOTAL', 8),('AMT_CREDIT', 9),('AMT_ANNUITY', 10),('AMT_GOODS_PRICE', 11),('NAME_TYPE_SUITE', 12),('NAME_INCOME_TYPE', 13),('NAME_EDUCATION_TYPE', 14),('NAME_FAMILY_STATUS', 15),('NAME_HOUSING_TYPE', 16),('REGION_POPULATION_RELATIVE', 17),('DAYS_BIRTH', 18),('DAYS_EMPLOYED', 19),('DAYS_REGISTRATION', 20),('DAYS_ID_PUBLISH', 21),('OWN_CAR_AGE', 22),('FLAG_MOBIL', 23),('FLAG_EMP_PHONE', 24),('FLAG_WORK_PHONE', 25),('FLAG_CONT_MOBILE', 26),('FLAG_PHONE', 27),('FLAG_EMAIL', 28),('OCCUPATION_TYPE', 29),('CNT_FAM_MEMBERS', 30),('REG_CITY_NOT_WORK_CITY', 31),('ORGANIZATION_TYPE', 32),('EXT_SOURCE_1', 33),('EXT_SOURCE_2', 34),('EXT_SOURCE_3', 35),('APARTMENTS_AVG', 36),('BASEMENTAREA_AVG', 37),('YEARS_BUILD_AVG', 38),('ELEVATORS_AVG', 39),('NONLIVINGAREA_AVG', 40),('OBS_30_CNT_SOCIAL_CIRCLE', 41),('DEF_30_CNT_SOCIAL_CIRCLE', 42),('OBS_60_CNT_SOCIAL_CIRCLE', 43),('DEF_60_CNT_SOCIAL_CIRCLE', 44),('DAYS_LAST_PHONE_CHANGE', 45),('FLAG_DOCUMENT_2', 46),('FLAG_DOCUMENT_3', 47),('FLAG_DOCUMENT_4', 48),('FLAG_DOCUMENT_5', 49),('FLAG_DOCUMENT_6', 50),('FLAG_DOCUMENT_7', 51),('FLAG_DOCUMENT_8', 52),('FLAG_DOCUMENT_9', 53),('FLAG_DOCUMENT_10', 54),('FLAG_DOCUMENT_11', 55),('FLAG_DOCUMENT_12', 56),('FLAG_DOCUMENT_13', 57),('FLAG_DOCUMENT_14', 58),('FLAG_DOCUMENT_15', 59),('FLAG_DOCUMENT_16', 60),('FLAG_DOCUMENT_17', 61),('FLAG_DOCUMENT_18', 62),('FLAG_DOCUMENT_19', 63),('FLAG_DOCUMENT_20', 64),('FLAG_DOCUMENT_21', 65),('AMT_REQ_CREDIT_BUREAU_YEAR', 66)) v(column_name, position)),
n AS (
  SELECT count(*) AS n_rows, count(SK_ID_CURR) AS SK_ID_CURR, count(TARGET) AS TARGET, count(NAME_CONTRACT_TYPE) AS NAME_CONTRACT_TYPE, count(CODE_GENDER) AS CODE_GENDER, count(FLAG_OWN_CAR) AS FLAG_OWN_CAR, count(FLAG_OWN_REALTY) AS FLAG_OWN_REALTY, count(CNT_CHILDREN) AS CNT_CHILDREN, count(AMT_INCOME_TOTAL) AS AMT_INCOME_TOTAL, count(AMT_CREDIT) AS AMT_CREDIT, count(AMT_ANNUITY) AS AMT_ANNUITY, count(AMT_GOODS_PRICE) AS AMT_GOODS_PRICE, count(NAME_TYPE_SUITE) AS NAME_TYPE_SUITE, count(NAME_INCOME_TYPE) AS NAME_INCOME_TYPE, count(NAME_EDUCATION_TYPE) AS NAME_EDUCATION_TYPE, count(NAME_FAMILY_STATUS) AS NAME_FAMILY_STATUS, count(NAME_HOUSING_TYPE) AS NAME_HOUSING_TYPE, count(REGION_POPULATION_RELATIVE) AS REGION_POPULATION_RELATIVE, count(DAYS_BIRTH) AS DAYS_BIRTH, count(DAYS_EMPLOYED) AS DAYS_EMPLOYED, count(DAYS_REGISTRATION) AS DAYS_REGISTRATION, count(DAYS_ID_PUBLISH) AS DAYS_ID_PUBLISH, count(OWN_CAR_AGE) AS OWN_CAR_AGE, count(FLAG_MOBIL) AS FLAG_MOBIL, count(FLAG_EMP_PHONE) AS FLAG_EMP_PHONE, count(FLAG_WORK_PHONE) AS FLAG_WORK_PHONE, count(FLAG_CONT_MOBILE) AS FLAG_CONT_MOBILE, count(FLAG_PHONE) AS FLAG_PHONE, count(FLAG_EMAIL) AS FLAG_EMAIL, count(OCCUPATION_TYPE) AS OCCUPATION_TYPE, count(CNT_FAM_MEMBERS) AS CNT_FAM_MEMBERS, count(REG_CITY_NOT_WORK_CITY) AS REG_CITY_NOT_WORK_CITY, count(ORGANIZATION_TYPE) AS ORGANIZATION_TYPE, count(EXT_SOURCE_1) AS EXT_SOURCE_1, count(EXT_SOURCE_2) AS EXT_SOURCE_2, count(EXT_SOURCE_3) AS EXT_SOURCE_3, count(APARTMENTS_AVG) AS APARTMENTS_AVG, count(BASEMENTAREA_AVG) AS BASEMENTAREA_AVG, count(YEARS_BUILD_AVG) AS YEARS_BUILD_AVG, count(ELEVATORS_AVG) AS ELEVATORS_AVG, count(NONLIVINGAREA_AVG) AS NONLIVINGAREA_AVG, count(OBS_30_CNT_SOCIAL_CIRCLE) AS OBS_30_CNT_SOCIAL_CIRCLE, count(DEF_30_CNT_SOCIAL_CIRCLE) AS DEF_30_CNT_SOCIAL_CIRCLE, count(OBS_60_CNT_SOCIAL_CIRCLE) AS OBS_60_CNT_SOCIAL_CIRCLE, count(DEF_60_CNT_SOCIAL_CIRCLE) AS DEF_60_CNT_SOCIAL_CIRCLE, count(DAYS_LAST_PHONE_CHANGE) AS DAYS_LAST_PHONE_CHANGE, count(FLAG_DOCUMENT_2) AS FLAG_DOCUMENT_2, count(FLAG_DOCUMENT_3) AS FLAG_DOCUMENT_3, count(FLAG_DOCUMENT_4) AS FLAG_DOCUMENT_4, count(FLAG_DOCUMENT_5) AS FLAG_DOCUMENT_5, count(FLAG_DOCUMENT_6) AS FLAG_DOCUMENT_6, count(FLAG_DOCUMENT_7) AS FLAG_DOCUMENT_7, count(FLAG_DOCUMENT_8) AS FLAG_DOCUMENT_8, count(FLAG_DOCUMENT_9) AS FLAG_DOCUMENT_9, count(FLAG_DOCUMENT_10) AS FLAG_DOCUMENT_10, count(FLAG_DOCUMENT_11) AS FLAG_DOCUMENT_11, count(FLAG_DOCUMENT_12) AS FLAG_DOCUMENT_12, count(FLAG_DOCUMENT_13) AS FLAG_DOCUMENT_13, count(FLAG_DOCUMENT_14) AS FLAG_DOCUMENT_14, count(FLAG_DOCUMENT_15) AS FLAG_DOCUMENT_15, count(FLAG_DOCUMENT_16) AS FLAG_DOCUMENT_16, count(FLAG_DOCUMENT_17) AS FLAG_DOCUMENT_17, count(FLAG_DOCUMENT_18) AS FLAG_DOCUMENT_18, count(FLAG_DOCUMENT_19) AS FLAG_DOCUMENT_19, count(FLAG_DOCUMENT_20) AS FLAG_DOCUMENT_20, count(FLAG_DOCUMENT_21) AS FLAG_DOCUMENT_21, count(AMT_REQ_CREDIT_BUREAU_YEAR) AS AMT_REQ_CREDIT_BUREAU_YEAR FROM c
),
l AS (SELECT * FROM n UNPIVOT (n_present FOR column_name IN (SK_ID_CURR, TARGET, NAME_CONTRACT_TYPE, CODE_GENDER, FLAG_OWN_CAR, FLAG_OWN_REALTY, CNT_CHILDREN, AMT_INCOME_TOTAL, AMT_CREDIT, AMT_ANNUITY, AMT_GOODS_PRICE, NAME_TYPE_SUITE, NAME_INCOME_TYPE, NAME_EDUCATION_TYPE, NAME_FAMILY_STATUS, NAME_HOUSING_TYPE, REGION_POPULATION_RELATIVE, DAYS_BIRTH, DAYS_EMPLOYED, DAYS_REGISTRATION, DAYS_ID_PUBLISH, OWN_CAR_AGE, FLAG_MOBIL, FLAG_EMP_PHONE, FLAG_WORK_PHONE, FLAG_CONT_MOBILE, FLAG_PHONE, FLAG_EMAIL, OCCUPATION_TYPE, CNT_FAM_MEMBERS, REG_CITY_NOT_WORK_CITY, ORGANIZATION_TYPE, EXT_SOURCE_1, EXT_SOURCE_2, EXT_SOURCE_3, APARTMENTS_AVG, BASEMENTAREA_AVG, YEARS_BUILD_AVG, ELEVATORS_AVG, NONLIVINGAREA_AVG, OBS_30_CNT_SOCIAL_CIRCLE, DEF_30_CNT_SOCIAL_CIRCLE, OBS_60_CNT_SOCIAL_CIRCLE, DEF_60_CNT_SOCIAL_CIRCLE, DAYS_LAST_PHONE_CHANGE, FLAG_DOCUMENT_2, FLAG_DOCUMENT_3, FLAG_DOCUMENT_4, FLAG_DOCUMENT_5, FLAG_DOCUMENT_6, FLAG_DOCUMENT_7, FLAG_DOCUMENT_8, FLAG_DOCUMENT_9, FLAG_DOCUMENT_10, FLAG_DOCUMENT_11, FLAG_DOCUMENT_12, FLAG_DOCUMENT_13, FLAG_DOCUMENT_14, FLAG_DOCUMENT_15, FLAG_DOCUMENT_16, FLAG_DOCUMENT_17, FLAG_DOCUMENT_18, FLAG_DOCUMENT_19, FLAG_DOCUMENT_20, FLAG_DOCUMENT_21, AMT_REQ_CREDIT_BUREAU_YEAR)))
SELECT p.column_name, CAST(p.position AS INTEGER) AS position, l.n_present, l.n_rows,
  l.n_present / l.n_rows AS completeness
FROM p JOIN l ON p.column_name = l.column_name
