-- Real over null importance and relative drift importance; flagged when the ratio is at most 12 and drift exceeds 1.
WITH r AS (SELECT feature, avg(importance) AS real_importance FROM importance_reports WHERE report = 'real' GROUP BY feature),
n AS (SELECT feature, CASE WHEN avg(importance) = 0 THEN 0.0001 ELSE avg(importance) END AS null_importance
      FROM importance_reports WHERE report = 'null' GROUP BY feature),
dr AS (SELECT run, feature, avg(importance) AS m FROM importance_reports WHERE report = 'drift' GROUP BY run, feature),
md AS (SELECT run, quantile_cont(m, 0.5) AS med FROM dr GROUP BY run),
nr AS (SELECT count(DISTINCT run) AS k FROM dr),
d AS (SELECT feature, avg(m / nullif(med, 0)) AS drift_importance FROM dr JOIN md USING (run)
      GROUP BY feature HAVING count(DISTINCT run) = (SELECT k FROM nr))
SELECT r.feature, real_importance, null_importance, drift_importance,
  real_importance / null_importance AS reweighted_importance,
  real_importance / null_importance <= 12 AND drift_importance > 1 AS flagged
FROM r JOIN n USING (feature) JOIN d USING (feature)
