SELECT column_name, q1, median(value) AS median, q3,
  min(value) FILTER (NOT below) AS whisker_low, max(value) FILTER (NOT above) AS whisker_high,
  count(*) FILTER (below) AS n_below, count(*) FILTER (above) AS n_above
FROM {{judged passengers}} WHERE column_name IN ('age', 'fare') GROUP BY ALL
