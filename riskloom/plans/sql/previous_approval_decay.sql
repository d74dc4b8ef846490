-- Asked over granted, signed approval and approval decayed by the squared decision age.
SELECT SK_ID_PREV, SK_ID_CURR,
  AMT_APPLICATION / nullif(AMT_CREDIT, 0) AS APP_CREDIT_PERC,
  CAST(CASE NAME_CONTRACT_STATUS WHEN 'Approved' THEN 1 WHEN 'Refused' THEN -1 ELSE 0 END AS INTEGER) AS HUMAN_EVAL,
  CASE NAME_CONTRACT_STATUS WHEN 'Approved' THEN 1 WHEN 'Refused' THEN -1 ELSE 0 END
    / nullif(CAST(DAYS_DECISION AS DOUBLE) * DAYS_DECISION, 0) AS TIME_DECAYED_HUMAN_EVAL
FROM previous_application
