-- z-scores with the sample standard deviation; nulls stay null.
WITH a AS (SELECT * FROM (SELECT * FROM application_train UNION ALL BY NAME SELECT * FROM application_test)),
m AS (SELECT avg(EXT_SOURCE_1) AS m_EXT_SOURCE_1, stddev_samp(EXT_SOURCE_1) AS s_EXT_SOURCE_1, avg(EXT_SOURCE_2) AS m_EXT_SOURCE_2, stddev_samp(EXT_SOURCE_2) AS s_EXT_SOURCE_2, avg(EXT_SOURCE_3) AS m_EXT_SOURCE_3, stddev_samp(EXT_SOURCE_3) AS s_EXT_SOURCE_3, avg(APARTMENTS_AVG) AS m_APARTMENTS_AVG, stddev_samp(APARTMENTS_AVG) AS s_APARTMENTS_AVG, avg(BASEMENTAREA_AVG) AS m_BASEMENTAREA_AVG, stddev_samp(BASEMENTAREA_AVG) AS s_BASEMENTAREA_AVG, avg(YEARS_BUILD_AVG) AS m_YEARS_BUILD_AVG, stddev_samp(YEARS_BUILD_AVG) AS s_YEARS_BUILD_AVG, avg(ELEVATORS_AVG) AS m_ELEVATORS_AVG, stddev_samp(ELEVATORS_AVG) AS s_ELEVATORS_AVG, avg(NONLIVINGAREA_AVG) AS m_NONLIVINGAREA_AVG, stddev_samp(NONLIVINGAREA_AVG) AS s_NONLIVINGAREA_AVG FROM a)
SELECT a.SK_ID_CURR, (a.EXT_SOURCE_1 - m_EXT_SOURCE_1) / nullif(s_EXT_SOURCE_1, 0) AS EXT_SOURCE_1, (a.EXT_SOURCE_2 - m_EXT_SOURCE_2) / nullif(s_EXT_SOURCE_2, 0) AS EXT_SOURCE_2, (a.EXT_SOURCE_3 - m_EXT_SOURCE_3) / nullif(s_EXT_SOURCE_3, 0) AS EXT_SOURCE_3, (a.APARTMENTS_AVG - m_APARTMENTS_AVG) / nullif(s_APARTMENTS_AVG, 0) AS APARTMENTS_AVG, (a.BASEMENTAREA_AVG - m_BASEMENTAREA_AVG) / nullif(s_BASEMENTAREA_AVG, 0) AS BASEMENTAREA_AVG, (a.YEARS_BUILD_AVG - m_YEARS_BUILD_AVG) / nullif(s_YEARS_BUILD_AVG, 0) AS YEARS_BUILD_AVG, (a.ELEVATORS_AVG - m_ELEVATORS_AVG) / nullif(s_ELEVATORS_AVG, 0) AS ELEVATORS_AVG, (a.NONLIVINGAREA_AVG - m_NONLIVINGAREA_AVG) / nullif(s_NONLIVINGAREA_AVG, 0) AS NONLIVINGAREA_AVG
FROM a, m
