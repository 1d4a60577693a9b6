WITH fenced AS (
  SELECT event_type, IF(isnan(value), NULL, value) AS x, low_fence, high_fence
  FROM events, {{profile events}} WHERE column_name = 'value' AND event_type IS NOT NULL)
SELECT event_type, count(*) AS n_rows,
  count(*) FILTER (x NOT BETWEEN low_fence AND high_fence) AS n_outliers, avg(x) AS mean_value,
  avg(least(greatest(x, low_fence), high_fence)) FILTER (x IS NOT NULL) AS capped_mean
FROM fenced GROUP BY ALL
