-- Missing external scores and building averages filled with each column's exact median.
WITH a AS (SELECT * FROM (SELECT * FROM application_train UNION ALL BY NAME SELECT * FROM application_test)),
m AS (SELECT quantile_cont(EXT_SOURCE_1, 0.5) AS EXT_SOURCE_1, quantile_cont(EXT_SOURCE_2, 0.5) AS EXT_SOURCE_2, quantile_cont(EXT_SOURCE_3, 0.5) AS EXT_SOURCE_3, quantile_cont(APARTMENTS_AVG, 0.5) AS APARTMENTS_AVG, quantile_cont(BASEMENTAREA_AVG, 0.5) AS BASEMENTAREA_AVG, quantile_cont(YEARS_BUILD_AVG, 0.5) AS YEARS_BUILD_AVG, quantile_cont(ELEVATORS_AVG, 0.5) AS ELEVATORS_AVG, quantile_cont(NONLIVINGAREA_AVG, 0.5) AS NONLIVINGAREA_AVG FROM a)
SELECT a.SK_ID_CURR, CAST(coalesce(a.EXT_SOURCE_1, m.EXT_SOURCE_1) AS DOUBLE) AS EXT_SOURCE_1, CAST(coalesce(a.EXT_SOURCE_2, m.EXT_SOURCE_2) AS DOUBLE) AS EXT_SOURCE_2, CAST(coalesce(a.EXT_SOURCE_3, m.EXT_SOURCE_3) AS DOUBLE) AS EXT_SOURCE_3, CAST(coalesce(a.APARTMENTS_AVG, m.APARTMENTS_AVG) AS DOUBLE) AS APARTMENTS_AVG, CAST(coalesce(a.BASEMENTAREA_AVG, m.BASEMENTAREA_AVG) AS DOUBLE) AS BASEMENTAREA_AVG, CAST(coalesce(a.YEARS_BUILD_AVG, m.YEARS_BUILD_AVG) AS DOUBLE) AS YEARS_BUILD_AVG, CAST(coalesce(a.ELEVATORS_AVG, m.ELEVATORS_AVG) AS DOUBLE) AS ELEVATORS_AVG, CAST(coalesce(a.NONLIVINGAREA_AVG, m.NONLIVINGAREA_AVG) AS DOUBLE) AS NONLIVINGAREA_AVG
FROM a, m
