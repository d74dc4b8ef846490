-- All real-report rows of the 40 features with the highest mean importance.
WITH real AS (SELECT * FROM importance_reports WHERE report = 'real'),
m AS (SELECT feature, avg(importance) AS mean_importance FROM real GROUP BY feature),
top AS (SELECT feature, mean_importance, CAST(row_number() OVER (ORDER BY mean_importance DESC, feature) AS INTEGER) AS rank
        FROM m QUALIFY rank <= 40)
SELECT real.feature, real.fold, real.run, real.importance, top.rank, top.mean_importance
FROM real JOIN top ON real.feature = top.feature
