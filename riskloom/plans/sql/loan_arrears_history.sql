WITH due AS (SELECT DISTINCT SK_ID_PREV, NUM_INSTALMENT_VERSION, NUM_INSTALMENT_NUMBER, DAYS_INSTALMENT, AMT_INSTALMENT FROM installments_payments),
changes AS (
  SELECT SK_ID_PREV, ceil(DAYS_INSTALMENT) AS day, AMT_INSTALMENT AS owed FROM due
  UNION ALL
  SELECT SK_ID_PREV, ceil(DAYS_ENTRY_PAYMENT), -AMT_PAYMENT FROM (SELECT DISTINCT * FROM installments_payments)
  WHERE AMT_PAYMENT IS NOT NULL AND DAYS_ENTRY_PAYMENT IS NOT NULL),
by_day AS (SELECT SK_ID_PREV, CAST(day AS BIGINT) AS day, sum(owed) AS owed FROM changes WHERE day <= 0 GROUP BY ALL),
-- every day of every loan, from its first change on
days AS (SELECT SK_ID_PREV, unnest(range(min(day), 1)) AS day FROM by_day GROUP BY SK_ID_PREV),
balances AS (
  SELECT SK_ID_PREV, day, sum(coalesce(owed, 0)) OVER (PARTITION BY SK_ID_PREV ORDER BY day) AS owed
  FROM days LEFT JOIN by_day USING (SK_ID_PREV, day)),
arrears AS (SELECT SK_ID_PREV, day, CASE WHEN owed < 0.005 THEN 0 ELSE owed END AS owed FROM balances),
numbered AS (SELECT *, day - row_number() OVER (PARTITION BY SK_ID_PREV ORDER BY day) AS run FROM arrears WHERE owed > 0),
runs AS (SELECT SK_ID_PREV, max(n) AS longest FROM (SELECT SK_ID_PREV, run, count(*) AS n FROM numbered GROUP BY ALL) GROUP BY ALL),
loans AS (SELECT SK_ID_PREV, max(owed) AS most, max(owed) FILTER (day = 0) AS now, count(*) FILTER (owed > 0) AS n FROM arrears GROUP BY ALL)
SELECT SK_ID_PREV, count(*) AS installments, coalesce(any_value(most), 0) AS max_arrears, coalesce(any_value(now), 0) AS arrears_now,
       coalesce(any_value(n), 0) AS days_in_arrears, coalesce(any_value(longest), 0) AS longest_arrears
FROM due LEFT JOIN loans USING (SK_ID_PREV) LEFT JOIN runs USING (SK_ID_PREV) GROUP BY SK_ID_PREV
