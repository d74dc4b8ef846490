-- Logit, centred and ratio forms of the external scores, and the halving decay of bureau enquiries.
WITH a AS (SELECT * FROM (SELECT * FROM application_train UNION ALL BY NAME SELECT * FROM application_test)),
t AS (
SELECT SK_ID_CURR,
  CASE WHEN EXT_SOURCE_1 > 0 AND EXT_SOURCE_1 < 1 THEN ln(EXT_SOURCE_1 / (1 - EXT_SOURCE_1)) END AS EXT_SOURCE_1_logit,
  EXT_SOURCE_1 - (SELECT avg(EXT_SOURCE_1) FROM a) AS EXT_SOURCE_1_mean_centred,
  EXT_SOURCE_1 - (SELECT quantile_cont(EXT_SOURCE_1, 0.5) FROM a) AS EXT_SOURCE_1_median_centred,
  CASE WHEN EXT_SOURCE_2 > 0 AND EXT_SOURCE_2 < 1 THEN ln(EXT_SOURCE_2 / (1 - EXT_SOURCE_2)) END AS EXT_SOURCE_2_logit,
  EXT_SOURCE_2 - (SELECT avg(EXT_SOURCE_2) FROM a) AS EXT_SOURCE_2_mean_centred,
  EXT_SOURCE_2 - (SELECT quantile_cont(EXT_SOURCE_2, 0.5) FROM a) AS EXT_SOURCE_2_median_centred,
  CASE WHEN EXT_SOURCE_3 > 0 AND EXT_SOURCE_3 < 1 THEN ln(EXT_SOURCE_3 / (1 - EXT_SOURCE_3)) END AS EXT_SOURCE_3_logit,
  EXT_SOURCE_3 - (SELECT avg(EXT_SOURCE_3) FROM a) AS EXT_SOURCE_3_mean_centred,
  EXT_SOURCE_3 - (SELECT quantile_cont(EXT_SOURCE_3, 0.5) FROM a) AS EXT_SOURCE_3_median_centred,
  AMT_REQ_CREDIT_BUREAU_YEAR
FROM a)
SELECT * EXCLUDE (AMT_REQ_CREDIT_BUREAU_YEAR),
  EXT_SOURCE_1_mean_centred / nullif(EXT_SOURCE_2_mean_centred, 0) AS centred_ratio_1_2,
  100.0 / pow(2.0, AMT_REQ_CREDIT_BUREAU_YEAR) AS decay_REQ
FROM t
