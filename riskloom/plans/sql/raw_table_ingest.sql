-- Row counts, rows with a null identifying column and exact repeats of each delivered table.
SELECT 'application_train' AS table_name, count(*) AS row_count, count(*) - count(SK_ID_CURR) AS null_key_rows, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM application_train)) AS repeated_rows FROM application_train
UNION ALL
SELECT 'application_test' AS table_name, count(*) AS row_count, count(*) - count(SK_ID_CURR) AS null_key_rows, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM application_test)) AS repeated_rows FROM application_test
UNION ALL
SELECT 'bureau' AS table_name, count(*) AS row_count, count(*) - count(SK_ID_BUREAU) AS null_key_rows, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM bureau)) AS repeated_rows FROM bureau
UNION ALL
SELECT 'bureau_balance' AS table_name, count(*) AS row_count, count(*) - count(SK_ID_BUREAU) AS null_key_rows, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM bureau_balance)) AS repeated_rows FROM bureau_balance
UNION ALL
SELECT 'previous_application' AS table_name, count(*) AS row_count, count(*) - count(SK_ID_PREV) AS null_key_rows, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM previous_application)) AS repeated_rows FROM previous_application
UNION ALL
SELECT 'pos_cash_balance' AS table_name, count(*) AS row_count, count(*) - count(SK_ID_PREV) AS null_key_rows, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM pos_cash_balance)) AS repeated_rows FROM pos_cash_balance
UNION ALL
SELECT 'installments_payments' AS table_name, count(*) AS row_count, count(*) - count(SK_ID_PREV) AS null_key_rows, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM installments_payments)) AS repeated_rows FROM installments_payments
UNION ALL
SELECT 'credit_card_balance' AS table_name, count(*) AS row_count, count(*) - count(SK_ID_PREV) AS null_key_rows, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM credit_card_balance)) AS repeated_rows FROM credit_card_balance
UNION ALL
SELECT 'model_predictions' AS table_name, count(*) AS row_count, count(*) - count(SK_ID_CURR) AS null_key_rows, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM model_predictions)) AS repeated_rows FROM model_predictions
UNION ALL
SELECT 'importance_reports' AS table_name, count(*) AS row_count, count(*) - count(feature) AS null_key_rows, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM importance_reports)) AS repeated_rows FROM importance_reports
