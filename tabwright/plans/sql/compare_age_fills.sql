WITH unlabelled AS (FROM {{judged passengers}} WHERE column_name <> 'survived'),
by_title AS (
  SELECT passenger_id, title,
    avg(age) FILTER (title IS NOT NULL) OVER (PARTITION BY title) AS age_by_title
  FROM {{derived_passengers}})
SELECT passenger_id, title, age_imputed AS age_by_neighbors, age_by_title,
  age_imputed - age_by_title AS difference
FROM {{neighbor_ages unlabelled}} JOIN by_title USING (passenger_id) WHERE was_missing
