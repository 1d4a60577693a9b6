WITH numbers AS (FROM {{judged applications}} WHERE role = 'numeric' AND NOT is_id),
refitted AS (
  SELECT column_name, quantile_cont(capped, [.25, .75]::DOUBLE[]) AS q FROM numbers GROUP BY ALL)
SELECT column_name, count(*) FILTER (below OR above) AS n_capped, avg(value) AS mean_before,
  avg(capped) AS mean_after, min(capped) AS min_after, max(capped) AS max_after,
  count(*) FILTER (capped NOT BETWEEN q[1] - 1.5 * (q[2] - q[1]) AND q[2] + 1.5 * (q[2] - q[1]))
    AS n_outliers_after
FROM numbers JOIN refitted USING (column_name) GROUP BY ALL
