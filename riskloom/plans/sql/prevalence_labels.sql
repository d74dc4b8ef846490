-- Labelled applicants keep their label; unlabelled ones are 1 when their test score reaches the default rate.
WITH rate AS (SELECT avg(TARGET) AS r FROM application_train),
models AS (SELECT DISTINCT model FROM model_predictions),
tst AS (SELECT DISTINCT SK_ID_CURR, model, score FROM model_predictions WHERE kind = 'test' AND score IS NOT NULL)
SELECT m.model, t.SK_ID_CURR, true AS is_labelled, CAST(t.TARGET AS INTEGER) AS label FROM models m, application_train t
UNION ALL
SELECT model, SK_ID_CURR, false, CAST(score >= (SELECT r FROM rate) AS INTEGER) FROM tst
