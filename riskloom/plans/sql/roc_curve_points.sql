-- False and true positive rates at every distinct out-of-fold score.
WITH oof AS (
  SELECT DISTINCT p.SK_ID_CURR, p.model, p.kind, p.fold, p.score FROM model_predictions p
  WHERE p.kind = 'oof' AND p.score IS NOT NULL
),
s AS (SELECT oof.*, t.TARGET FROM oof JOIN application_train t ON oof.SK_ID_CURR = t.SK_ID_CURR),
c AS (SELECT model, score, count(*) FILTER (WHERE TARGET = 1) AS pos, count(*) FILTER (WHERE TARGET = 0) AS neg
      FROM s GROUP BY model, score),
t AS (SELECT model, sum(pos) AS P, sum(neg) AS N FROM c GROUP BY model)
SELECT c.model, c.score AS threshold,
  CASE WHEN P > 0 AND N > 0 THEN sum(neg) OVER (PARTITION BY c.model ORDER BY score DESC) / N END AS fpr,
  CASE WHEN P > 0 AND N > 0 THEN sum(pos) OVER (PARTITION BY c.model ORDER BY score DESC) / P END AS tpr
FROM c JOIN t ON c.model = t.model
