-- Frequency of every distinct value of every string column of both application tables.
WITH a AS (SELECT * FROM (SELECT * FROM application_train UNION ALL BY NAME SELECT * FROM application_test)),
total AS (SELECT count(*) AS n FROM a),
c AS (
  SELECT 'NAME_CONTRACT_TYPE' AS column_name, NAME_CONTRACT_TYPE AS value FROM a UNION ALL SELECT 'CODE_GENDER' AS column_name, CODE_GENDER AS value FROM a UNION ALL SELECT 'FLAG_OWN_CAR' AS column_name, FLAG_OWN_CAR AS value FROM a UNION ALL SELECT 'FLAG_OWN_REALTY' AS column_name, FLAG_OWN_REALTY AS value FROM a UNION ALL SELECT 'NAME_TYPE_SUITE' AS column_name, NAME_TYPE_SUITE AS value FROM a UNION ALL SELECT 'NAME_INCOME_TYPE' AS column_name, NAME_INCOME_TYPE AS value FROM a UNION ALL SELECT 'NAME_EDUCATION_TYPE' AS column_name, NAME_EDUCATION_TYPE AS value FROM a UNION ALL SELECT 'NAME_FAMILY_STATUS' AS column_name, NAME_FAMILY_STATUS AS value FROM a UNION ALL SELECT 'NAME_HOUSING_TYPE' AS column_name, NAME_HOUSING_TYPE AS value FROM a UNION ALL SELECT 'OCCUPATION_TYPE' AS column_name, OCCUPATION_TYPE AS value FROM a UNION ALL SELECT 'ORGANIZATION_TYPE' AS column_name, ORGANIZATION_TYPE AS value FROM a
),
nulls AS (SELECT column_name, count(*) - count(value) AS null_rows FROM c GROUP BY column_name)
SELECT c.column_name, c.value, count(*) AS n_rows, count(*) / max(total.n) AS share, max(nulls.null_rows) AS null_rows
FROM c JOIN nulls ON c.column_name = nulls.column_name, total
WHERE c.value IS NOT NULL GROUP BY c.column_name, c.value
