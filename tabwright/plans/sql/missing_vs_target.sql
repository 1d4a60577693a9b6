SELECT column_name, (level IS NULL)::INT AS na_flag, avg(survived) AS target_mean,
  count(survived) AS target_count
FROM {{judged passengers}} JOIN passengers ON passenger_id = row_id
WHERE n_missing > 0 GROUP BY ALL
