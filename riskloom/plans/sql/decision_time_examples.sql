WITH paid AS (SELECT DISTINCT * FROM installments_payments),
applications AS (
  SELECT p.SK_ID_PREV, count(q.SK_ID_PREV) AS prior_applications, count(*) FILTER (q.NAME_CONTRACT_STATUS = 'Refused') AS prior_refused,
         CAST(p.DAYS_DECISION - max(q.DAYS_DECISION) AS INTEGER) AS days_since_last
  FROM previous_application p LEFT JOIN previous_application q ON q.SK_ID_CURR = p.SK_ID_CURR AND q.DAYS_DECISION < p.DAYS_DECISION
  GROUP BY p.SK_ID_PREV, p.DAYS_DECISION),
credits AS (
  SELECT p.SK_ID_PREV, count(b.SK_ID_BUREAU) AS open_credits, coalesce(sum(b.AMT_CREDIT_SUM), 0) AS open_credit_sum
  FROM previous_application p LEFT JOIN bureau b ON b.SK_ID_CURR = p.SK_ID_CURR AND b.DAYS_CREDIT < p.DAYS_DECISION
   AND (b.DAYS_ENDDATE_FACT IS NULL OR b.DAYS_ENDDATE_FACT >= p.DAYS_DECISION)
  GROUP BY p.SK_ID_PREV),
payments AS (
  SELECT p.SK_ID_PREV, count(i.SK_ID_PREV) AS payments, count(*) FILTER (i.DAYS_ENTRY_PAYMENT > i.DAYS_INSTALMENT) AS late_payments
  FROM previous_application p LEFT JOIN paid i ON i.SK_ID_CURR = p.SK_ID_CURR AND i.DAYS_ENTRY_PAYMENT < p.DAYS_DECISION
  GROUP BY p.SK_ID_PREV),
outcomes AS (
  SELECT p.SK_ID_PREV, max(i.DAYS_ENTRY_PAYMENT - i.DAYS_INSTALMENT) AS worst_delay
  FROM previous_application p JOIN paid i ON i.SK_ID_PREV = p.SK_ID_PREV AND i.DAYS_ENTRY_PAYMENT >= p.DAYS_DECISION
  GROUP BY p.SK_ID_PREV)
SELECT p.SK_ID_PREV, p.SK_ID_CURR, p.DAYS_DECISION, prior_applications, prior_refused, days_since_last,
       open_credits, open_credit_sum, payments, late_payments, worst_delay
FROM previous_application p JOIN applications USING (SK_ID_PREV) JOIN credits USING (SK_ID_PREV) JOIN payments USING (SK_ID_PREV)
LEFT JOIN outcomes USING (SK_ID_PREV)
