-- Membership of each feature name in the real and null importance reports.
WITH a AS (SELECT DISTINCT feature FROM importance_reports WHERE report = 'real'),
n AS (SELECT DISTINCT feature FROM importance_reports WHERE report = 'null')
SELECT coalesce(a.feature, n.feature) AS feature, a.feature IS NOT NULL AS in_real, n.feature IS NOT NULL AS in_null
FROM a FULL OUTER JOIN n ON a.feature = n.feature
