-- Exact ROC AUC of each model's out-of-fold scores, per fold and pooled (fold null).
WITH oof AS (
  SELECT DISTINCT p.SK_ID_CURR, p.model, p.kind, p.fold, p.score FROM model_predictions p
  WHERE p.kind = 'oof' AND p.score IS NOT NULL
),
s AS (SELECT oof.*, t.TARGET FROM oof JOIN application_train t ON oof.SK_ID_CURR = t.SK_ID_CURR)
SELECT model, fold, count(*) FILTER (WHERE TARGET = 1) AS n_pos, count(*) FILTER (WHERE TARGET = 0) AS n_neg,
  CASE WHEN count(*) FILTER (WHERE TARGET = 1) > 0 AND count(*) FILTER (WHERE TARGET = 0) > 0 THEN
    (sum(rk) FILTER (WHERE TARGET = 1) - count(*) FILTER (WHERE TARGET = 1) * (count(*) FILTER (WHERE TARGET = 1) + 1) / 2.0)
    / (count(*) FILTER (WHERE TARGET = 1) * count(*) FILTER (WHERE TARGET = 0)) END AS auc
FROM (SELECT *, rank() OVER (PARTITION BY model, fold ORDER BY score)
        + (count(*) OVER (PARTITION BY model, fold, score) - 1) / 2.0 AS rk FROM (SELECT * FROM s WHERE fold IS NOT NULL)) GROUP BY model, fold
UNION ALL
SELECT model, fold, count(*) FILTER (WHERE TARGET = 1) AS n_pos, count(*) FILTER (WHERE TARGET = 0) AS n_neg,
  CASE WHEN count(*) FILTER (WHERE TARGET = 1) > 0 AND count(*) FILTER (WHERE TARGET = 0) > 0 THEN
    (sum(rk) FILTER (WHERE TARGET = 1) - count(*) FILTER (WHERE TARGET = 1) * (count(*) FILTER (WHERE TARGET = 1) + 1) / 2.0)
    / (count(*) FILTER (WHERE TARGET = 1) * count(*) FILTER (WHERE TARGET = 0)) END AS auc
FROM (SELECT *, rank() OVER (PARTITION BY model, fold ORDER BY score)
        + (count(*) OVER (PARTITION BY model, fold, score) - 1) / 2.0 AS rk FROM (SELECT * REPLACE (CAST(NULL AS INTEGER) AS fold) FROM s)) GROUP BY model, fold
