-- Age bands, employment tenure and life-stage ownership flags.
WITH a AS (
  SELECT SK_ID_CURR, DAYS_BIRTH / -365.0 AS age,
         CASE WHEN DAYS_EMPLOYED = 365243 THEN NULL ELSE DAYS_EMPLOYED END / -365.0 AS ye,
         FLAG_OWN_CAR, FLAG_OWN_REALTY
  FROM (SELECT * FROM application_train UNION ALL BY NAME SELECT * FROM application_test) WHERE CODE_GENDER IS DISTINCT FROM 'XNA'
)
SELECT SK_ID_CURR, age,
  CAST(age > 20 AND age <= 25 AS DOUBLE) AS is_age_betwee_20_and_25,
  CAST(age > 25 AND age <= 30 AS DOUBLE) AS is_age_betwee_25_and_30,
  CAST(age > 30 AND age <= 35 AS DOUBLE) AS is_age_betwee_30_and_35,
  CAST(age > 35 AND age <= 40 AS DOUBLE) AS is_age_betwee_35_and_40,
  CAST(age > 40 AND age <= 45 AS DOUBLE) AS is_age_betwee_40_and_45,
  CAST(age > 45 AND age <= 50 AS DOUBLE) AS is_age_betwee_45_and_50,
  CAST(age >= 50 AS DOUBLE) AS is_age_above_50,
  ye AS YEARS_EMPLOYED,
  CAST(coalesce(ye <= 0.5, false) AS INTEGER) AS maybe_they_have_no_job_before_half_year,
  CAST(coalesce(ye >= 0.5 AND ye <= 1, false) AS INTEGER) AS maybe_they_have_no_job_before_1_or_half_year,
  CAST(coalesce(ye > 1, false) AS INTEGER) AS they_must_do_other_thing_to_survive,
  CAST(coalesce(age < 22 AND FLAG_OWN_CAR = 'Y', false) AS INTEGER) AS fresh_have_car,
  CAST(coalesce(age < 22 AND FLAG_OWN_REALTY = 'Y', false) AS INTEGER) AS fresh_have_house,
  CAST(coalesce(age < 22 AND FLAG_OWN_CAR = 'Y' AND FLAG_OWN_REALTY = 'Y', false) AS INTEGER) AS fresh_have_house_and_car,
  CAST(coalesce(age > 50 AND FLAG_OWN_CAR = 'N', false) AS INTEGER) AS old_no_car,
  CAST(coalesce(age > 50 AND FLAG_OWN_REALTY = 'N', false) AS INTEGER) AS old_no_house,
  CAST(coalesce(age > 50 AND FLAG_OWN_CAR = 'N' AND FLAG_OWN_REALTY = 'N', false) AS INTEGER) AS old_no_house_and_car
FROM a
