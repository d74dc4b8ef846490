-- Per bureau credit: months seen, first and last month, last status and worst delay digit.
WITH d AS (SELECT DISTINCT SK_ID_BUREAU, MONTHS_BALANCE, STATUS FROM bureau_balance)
SELECT SK_ID_BUREAU, CAST(count(*) AS INTEGER) AS months_seen, min(MONTHS_BALANCE) AS first_month,
  max(MONTHS_BALANCE) AS last_month, arg_max(STATUS, MONTHS_BALANCE) AS last_status,
  CAST(coalesce(max(CASE WHEN STATUS IN ('1','2','3','4','5') THEN CAST(STATUS AS INTEGER) END), 0) AS INTEGER) AS worst_delay
FROM d GROUP BY SK_ID_BUREAU
