-- Codes from 1 by first appearance (smallest SK_ID_CURR) for each string column's values.
WITH a AS (SELECT * FROM (SELECT * FROM application_train UNION ALL BY NAME SELECT * FROM application_test)),
c AS (SELECT 'NAME_CONTRACT_TYPE' AS column_name, NAME_CONTRACT_TYPE AS value, SK_ID_CURR FROM a UNION ALL SELECT 'CODE_GENDER' AS column_name, CODE_GENDER AS value, SK_ID_CURR FROM a UNION ALL SELECT 'FLAG_OWN_CAR' AS column_name, FLAG_OWN_CAR AS value, SK_ID_CURR FROM a UNION ALL SELECT 'FLAG_OWN_REALTY' AS column_name, FLAG_OWN_REALTY AS value, SK_ID_CURR FROM a UNION ALL SELECT 'NAME_TYPE_SUITE' AS column_name, NAME_TYPE_SUITE AS value, SK_ID_CURR FROM a UNION ALL SELECT 'NAME_INCOME_TYPE' AS column_name, NAME_INCOME_TYPE AS value, SK_ID_CURR FROM a UNION ALL SELECT 'NAME_EDUCATION_TYPE' AS column_name, NAME_EDUCATION_TYPE AS value, SK_ID_CURR FROM a UNION ALL SELECT 'NAME_FAMILY_STATUS' AS column_name, NAME_FAMILY_STATUS AS value, SK_ID_CURR FROM a UNION ALL SELECT 'NAME_HOUSING_TYPE' AS column_name, NAME_HOUSING_TYPE AS value, SK_ID_CURR FROM a UNION ALL SELECT 'OCCUPATION_TYPE' AS column_name, OCCUPATION_TYPE AS value, SK_ID_CURR FROM a UNION ALL SELECT 'ORGANIZATION_TYPE' AS column_name, ORGANIZATION_TYPE AS value, SK_ID_CURR FROM a),
f AS (SELECT column_name, value, min(SK_ID_CURR) AS first_id FROM c WHERE value IS NOT NULL GROUP BY column_name, value)
SELECT column_name, value, CAST(row_number() OVER (PARTITION BY column_name ORDER BY first_id, value) AS INTEGER) AS code FROM f
