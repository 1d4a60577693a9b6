SELECT day, column_name, count(value) AS n_present, count(*) FILTER (value < low_fence) AS n_below,
  count(*) FILTER (value > high_fence) AS n_above
FROM {{feed_cells}} JOIN {{profile applications}} USING (column_name)
WHERE day IS NOT NULL AND starts_with(column_name, 'amt_') GROUP BY day, column_name
