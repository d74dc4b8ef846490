WITH applicants AS (SELECT SK_ID_CURR FROM application_train UNION ALL SELECT SK_ID_CURR FROM application_test),
children AS (
  SELECT 'bureau' AS child_table, 'applicants' AS parent_table, SK_ID_CURR AS k, NULL AS owner FROM bureau
  UNION ALL SELECT 'previous_application', 'applicants', SK_ID_CURR, NULL FROM previous_application
  UNION ALL SELECT 'model_predictions', 'applicants', SK_ID_CURR, NULL FROM model_predictions
  UNION ALL SELECT 'bureau_balance', 'bureau', SK_ID_BUREAU, NULL FROM bureau_balance
  UNION ALL SELECT 'pos_cash_balance', 'previous_application', SK_ID_PREV, SK_ID_CURR FROM pos_cash_balance
  UNION ALL SELECT 'installments_payments', 'previous_application', SK_ID_PREV, SK_ID_CURR FROM installments_payments
  UNION ALL SELECT 'credit_card_balance', 'previous_application', SK_ID_PREV, SK_ID_CURR FROM credit_card_balance),
parents AS (
  SELECT 'applicants' AS parent_table, SK_ID_CURR AS k, NULL AS owner FROM applicants GROUP BY 2
  UNION ALL SELECT 'bureau', SK_ID_BUREAU, NULL FROM bureau GROUP BY 2
  UNION ALL SELECT 'previous_application', SK_ID_PREV, any_value(SK_ID_CURR) FROM previous_application GROUP BY 2),
links AS (SELECT DISTINCT child_table, parent_table FROM children)
SELECT l.child_table, l.parent_table,
  (SELECT count(*) FROM children c WHERE c.child_table = l.child_table) AS n_rows,
  (SELECT count(*) FROM children c ANTI JOIN parents p ON p.parent_table = c.parent_table AND p.k = c.k WHERE c.child_table = l.child_table) AS n_orphan_rows,
  (SELECT count(DISTINCT c.k) FROM children c ANTI JOIN parents p ON p.parent_table = c.parent_table AND p.k = c.k WHERE c.child_table = l.child_table) AS n_orphan_keys,
  (SELECT count(*) FROM parents p WHERE p.parent_table = l.parent_table AND p.k NOT IN (SELECT k FROM children c WHERE c.child_table = l.child_table AND k IS NOT NULL)) AS n_childless,
  CASE WHEN l.parent_table = 'previous_application' THEN
    (SELECT count(*) FROM children c JOIN parents p ON p.parent_table = c.parent_table AND p.k = c.k WHERE c.child_table = l.child_table AND c.owner <> p.owner) END AS n_owner_conflicts
FROM links l
