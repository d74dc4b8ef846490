-- Missing external scores filled with the mean among applicants whose other two scores share 0.05-wide bins.
WITH b AS (SELECT SK_ID_CURR, EXT_SOURCE_1, EXT_SOURCE_2, EXT_SOURCE_3, coalesce(CAST(round_even(EXT_SOURCE_1 / 0.05, 0) AS DOUBLE), -1.0) AS b1, coalesce(CAST(round_even(EXT_SOURCE_2 / 0.05, 0) AS DOUBLE), -1.0) AS b2, coalesce(CAST(round_even(EXT_SOURCE_3 / 0.05, 0) AS DOUBLE), -1.0) AS b3 FROM (SELECT * FROM application_train UNION ALL BY NAME SELECT * FROM application_test)),
f1 AS (SELECT b2, b3, avg(EXT_SOURCE_1) AS v FROM b GROUP BY b2, b3), f2 AS (SELECT b1, b3, avg(EXT_SOURCE_2) AS v FROM b GROUP BY b1, b3), f3 AS (SELECT b1, b2, avg(EXT_SOURCE_3) AS v FROM b GROUP BY b1, b2)
SELECT b.SK_ID_CURR, coalesce(b.EXT_SOURCE_1, f1.v) AS EXT_SOURCE_1, coalesce(b.EXT_SOURCE_2, f2.v) AS EXT_SOURCE_2, coalesce(b.EXT_SOURCE_3, f3.v) AS EXT_SOURCE_3
FROM b LEFT JOIN f1 ON b.b2 = f1.b2 AND b.b3 = f1.b3 LEFT JOIN f2 ON b.b1 = f2.b1 AND b.b3 = f2.b3 LEFT JOIN f3 ON b.b1 = f3.b1 AND b.b2 = f3.b2
