-- Hand-written ordinal score of the education level.
SELECT SK_ID_CURR,
  CASE NAME_EDUCATION_TYPE WHEN 'Academic degree' THEN 4.0 WHEN 'Higher education' THEN 3.0
    WHEN 'Incomplete higher' THEN 2.5 WHEN 'Secondary / secondary special' THEN 2.0
    WHEN 'Lower secondary' THEN 1.0 END AS education_score
FROM (SELECT * FROM application_train UNION ALL BY NAME SELECT * FROM application_test)
