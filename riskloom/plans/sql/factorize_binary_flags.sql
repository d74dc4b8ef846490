-- Codes 0, 1, ... by first appearance (smallest SK_ID_CURR); null is -1.
WITH a AS (SELECT * FROM (SELECT * FROM application_train UNION ALL BY NAME SELECT * FROM application_test)),
v_CODE_GENDER AS (SELECT CODE_GENDER AS v, CAST(row_number() OVER (ORDER BY min(SK_ID_CURR)) - 1 AS INTEGER) AS code
  FROM a WHERE CODE_GENDER IS NOT NULL GROUP BY CODE_GENDER), v_FLAG_OWN_CAR AS (SELECT FLAG_OWN_CAR AS v, CAST(row_number() OVER (ORDER BY min(SK_ID_CURR)) - 1 AS INTEGER) AS code
  FROM a WHERE FLAG_OWN_CAR IS NOT NULL GROUP BY FLAG_OWN_CAR), v_FLAG_OWN_REALTY AS (SELECT FLAG_OWN_REALTY AS v, CAST(row_number() OVER (ORDER BY min(SK_ID_CURR)) - 1 AS INTEGER) AS code
  FROM a WHERE FLAG_OWN_REALTY IS NOT NULL GROUP BY FLAG_OWN_REALTY)
SELECT a.SK_ID_CURR, CAST(coalesce(v_CODE_GENDER.code, -1) AS INTEGER) AS CODE_GENDER, CAST(coalesce(v_FLAG_OWN_CAR.code, -1) AS INTEGER) AS FLAG_OWN_CAR, CAST(coalesce(v_FLAG_OWN_REALTY.code, -1) AS INTEGER) AS FLAG_OWN_REALTY
FROM a LEFT JOIN v_CODE_GENDER ON a.CODE_GENDER = v_CODE_GENDER.v LEFT JOIN v_FLAG_OWN_CAR ON a.FLAG_OWN_CAR = v_FLAG_OWN_CAR.v LEFT JOIN v_FLAG_OWN_REALTY ON a.FLAG_OWN_REALTY = v_FLAG_OWN_REALTY.v
