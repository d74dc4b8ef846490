-- Equal-width histogram of mean real and null importances over a capped range.
WITH m AS (SELECT report, feature, avg(importance) AS v FROM importance_reports WHERE report IN ('real', 'null')
           GROUP BY report, feature),
r AS (SELECT report, min(v) AS lo, least(max(v), CASE report WHEN 'real' THEN 50.0 ELSE 100.0 END) AS hi FROM m GROUP BY report),
b AS (SELECT m.report, CASE WHEN r.hi = r.lo THEN 1 ELSE least(CAST(floor((v - lo) / ((hi - lo) / 100)) AS INTEGER) + 1, 100) END AS bin
      FROM m JOIN r ON m.report = r.report WHERE v <= hi),
g AS (SELECT r.report, CAST(i AS INTEGER) AS bin, lo, hi FROM r, range(1, 101) t(i))
SELECT g.report, g.bin, lo + (g.bin - 1) * (hi - lo) / 100 AS bin_low, lo + g.bin * (hi - lo) / 100 AS bin_high,
  count(b.bin) AS n_features
FROM g LEFT JOIN b ON g.report = b.report AND g.bin = b.bin
GROUP BY g.report, g.bin, lo, hi
