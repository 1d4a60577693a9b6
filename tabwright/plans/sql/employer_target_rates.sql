SELECT employer_id, count(*) AS n_rows, count(target) AS target_count, avg(target) AS target_mean,
  count(IF(isnan(car_age), NULL, car_age)) AS car_age_count
FROM applications WHERE employer_id IS NOT NULL GROUP BY ALL
