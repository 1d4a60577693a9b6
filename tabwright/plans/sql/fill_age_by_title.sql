SELECT passenger_id, title,
  coalesce(age, avg(age) FILTER (title IS NOT NULL) OVER (PARTITION BY title)) AS age_filled,
  age IS NULL AND age_filled IS NOT NULL AS was_filled
FROM {{derived_passengers}}
