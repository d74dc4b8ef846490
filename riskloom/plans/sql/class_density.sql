-- Gaussian kernel density of each external score per class on the grid 0.00 .. 1.00.
WITH v AS (
  SELECT 'EXT_SOURCE_1' AS column_name, TARGET, EXT_SOURCE_1 AS x FROM application_train
  UNION ALL SELECT 'EXT_SOURCE_2', TARGET, EXT_SOURCE_2 FROM application_train
  UNION ALL SELECT 'EXT_SOURCE_3', TARGET, EXT_SOURCE_3 FROM application_train
),
s AS (SELECT column_name, TARGET, count(x) AS n, stddev_samp(x) AS sd,
        stddev_samp(x) * pow(count(x), -0.2) AS h FROM v GROUP BY column_name, TARGET),
g AS (SELECT round(i / 100.0, 2) AS gx FROM range(0, 101) t(i)),
k AS (
  SELECT s.column_name, s.TARGET, g.gx,
    CASE WHEN s.n >= 2 AND s.sd > 0 THEN
      (SELECT sum(exp(-0.5 * pow((g.gx - v.x) / s.h, 2)) / sqrt(2 * pi())) FROM v
       WHERE v.column_name = s.column_name AND v.TARGET = s.TARGET AND v.x IS NOT NULL) / (s.n * s.h) END AS density
  FROM s, g
)
SELECT column_name, CAST(TARGET AS INTEGER) AS TARGET, gx AS x, density FROM k
