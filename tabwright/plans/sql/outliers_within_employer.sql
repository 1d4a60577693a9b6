WITH credits AS (
  SELECT employer_id, amt_credit AS x FROM applications WHERE NOT isnan(amt_credit)),
quartiles AS (
  SELECT employer_id, quantile_cont(x, [.25, .75]::DOUBLE[]) AS q FROM credits GROUP BY ALL),
fenced AS (
  SELECT *, q[1] - 1.5 * (q[2] - q[1]) AS low_fence, q[2] + 1.5 * (q[2] - q[1]) AS high_fence
  FROM credits JOIN quartiles USING (employer_id))
SELECT employer_id, count(*) AS n_present, low_fence, high_fence,
  count(*) FILTER (x NOT BETWEEN low_fence AND high_fence) AS n_outliers,
  avg(least(greatest(x, low_fence), high_fence)) AS capped_mean
FROM fenced GROUP BY ALL
