-- Mean and exact median importance per report and feature; useless when the median is 0.
SELECT report, feature, count(*) AS n_rows, avg(importance) AS importance_mean,
  quantile_cont(importance, 0.5) AS importance_median, quantile_cont(importance, 0.5) = 0 AS useless
FROM importance_reports GROUP BY report, feature
