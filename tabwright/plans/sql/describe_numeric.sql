SELECT column_name, n_present, mean, std, q[1] AS min_value, q[2] AS p01, q[3] AS p05, q[4] AS p25,
  q[5] AS p50, q[6] AS p75, q[7] AS p90, q[8] AS p99, q[9] AS max_value
FROM (
  SELECT column_name, count(value) AS n_present, avg(value) AS mean, stddev_samp(value) AS std,
    quantile_cont(value, [0, .01, .05, .25, .5, .75, .9, .99, 1]::DOUBLE[]) AS q
  FROM {{cells applications}} WHERE NOT is_text AND NOT ends_with(column_name, '_id') GROUP BY ALL)
