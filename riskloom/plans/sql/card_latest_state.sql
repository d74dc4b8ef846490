-- The latest monthly state of every card.
SELECT SK_ID_PREV, arg_max(SK_ID_CURR, MONTHS_BALANCE) AS SK_ID_CURR, max(MONTHS_BALANCE) AS MONTHS_BALANCE,
  arg_max(AMT_BALANCE, MONTHS_BALANCE) AS AMT_BALANCE, arg_max(AMT_CREDIT_LIMIT_ACTUAL, MONTHS_BALANCE) AS AMT_CREDIT_LIMIT_ACTUAL,
  arg_max(NAME_CONTRACT_STATUS, MONTHS_BALANCE) AS NAME_CONTRACT_STATUS, arg_max(SK_DPD, MONTHS_BALANCE) AS SK_DPD
FROM credit_card_balance GROUP BY SK_ID_PREV
