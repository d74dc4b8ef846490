-- Each applicant with each of its raw bureau credits, child columns prefixed.
SELECT s.SK_ID_CURR, b.SK_ID_BUREAU AS bureau__SK_ID_BUREAU, b.CREDIT_ACTIVE AS bureau__CREDIT_ACTIVE, b.CREDIT_CURRENCY AS bureau__CREDIT_CURRENCY, b.DAYS_CREDIT AS bureau__DAYS_CREDIT, b.CREDIT_DAY_OVERDUE AS bureau__CREDIT_DAY_OVERDUE, b.DAYS_CREDIT_ENDDATE AS bureau__DAYS_CREDIT_ENDDATE, b.DAYS_ENDDATE_FACT AS bureau__DAYS_ENDDATE_FACT, b.AMT_CREDIT_MAX_OVERDUE AS bureau__AMT_CREDIT_MAX_OVERDUE, b.CNT_CREDIT_PROLONG AS bureau__CNT_CREDIT_PROLONG, b.AMT_CREDIT_SUM AS bureau__AMT_CREDIT_SUM, b.AMT_CREDIT_SUM_DEBT AS bureau__AMT_CREDIT_SUM_DEBT, b.AMT_CREDIT_SUM_LIMIT AS bureau__AMT_CREDIT_SUM_LIMIT, b.AMT_CREDIT_SUM_OVERDUE AS bureau__AMT_CREDIT_SUM_OVERDUE, b.CREDIT_TYPE AS bureau__CREDIT_TYPE, b.DAYS_CREDIT_UPDATE AS bureau__DAYS_CREDIT_UPDATE, b.AMT_ANNUITY AS bureau__AMT_ANNUITY
FROM (SELECT SK_ID_CURR FROM application_train UNION ALL SELECT SK_ID_CURR FROM application_test) s
LEFT JOIN bureau b ON s.SK_ID_CURR = b.SK_ID_CURR
