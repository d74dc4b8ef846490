-- Equal-weight mean of the models' test scores per applicant scored by every model.
WITH t AS (SELECT DISTINCT * FROM model_predictions WHERE kind = 'test'),
m AS (SELECT count(DISTINCT model) AS k FROM t)
SELECT SK_ID_CURR, avg(score) AS TARGET FROM t GROUP BY SK_ID_CURR HAVING count(score) = (SELECT k FROM m)
