SELECT column_name, n_present, mean, std, q[1] AS min_value, q[2] AS p05, q[3] AS p10, q[4] AS p20,
  q[5] AS p30, q[6] AS p40, q[7] AS p50, q[8] AS p60, q[9] AS p70, q[10] AS p80, q[11] AS p90,
  q[12] AS p95, q[13] AS p99, q[14] AS max_value
FROM (
  SELECT column_name, count(value) AS n_present, avg(value) AS mean, stddev_samp(value) AS std,
    quantile_cont(value, [0, .05, .1, .2, .3, .4, .5, .6, .7, .8, .9, .95, .99, 1]::DOUBLE[]) AS q
  FROM {{cells applications}} WHERE NOT is_text AND contains(column_name, 'score') GROUP BY ALL)
