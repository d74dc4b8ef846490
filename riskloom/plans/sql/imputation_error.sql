-- Error of mean and median filling on hidden external-score cells.
WITH a AS (SELECT * FROM (SELECT * FROM application_train UNION ALL BY NAME SELECT * FROM application_test))
SELECT 'EXT_SOURCE_2' AS column_name, 'mean' AS method, count(*) AS n_hidden,
  avg(pow((SELECT avg(EXT_SOURCE_2) FROM a WHERE SK_ID_CURR % 10 <> 0) - EXT_SOURCE_2, 2)) AS mse
FROM a WHERE SK_ID_CURR % 10 = 0 AND EXT_SOURCE_2 IS NOT NULL UNION ALL SELECT 'EXT_SOURCE_2' AS column_name, 'median' AS method, count(*) AS n_hidden,
  avg(pow((SELECT quantile_cont(EXT_SOURCE_2, 0.5) FROM a WHERE SK_ID_CURR % 10 <> 0) - EXT_SOURCE_2, 2)) AS mse
FROM a WHERE SK_ID_CURR % 10 = 0 AND EXT_SOURCE_2 IS NOT NULL UNION ALL SELECT 'EXT_SOURCE_3' AS column_name, 'mean' AS method, count(*) AS n_hidden,
  avg(pow((SELECT avg(EXT_SOURCE_3) FROM a WHERE SK_ID_CURR % 10 <> 0) - EXT_SOURCE_3, 2)) AS mse
FROM a WHERE SK_ID_CURR % 10 = 0 AND EXT_SOURCE_3 IS NOT NULL UNION ALL SELECT 'EXT_SOURCE_3' AS column_name, 'median' AS method, count(*) AS n_hidden,
  avg(pow((SELECT quantile_cont(EXT_SOURCE_3, 0.5) FROM a WHERE SK_ID_CURR % 10 <> 0) - EXT_SOURCE_3, 2)) AS mse
FROM a WHERE SK_ID_CURR % 10 = 0 AND EXT_SOURCE_3 IS NOT NULL
