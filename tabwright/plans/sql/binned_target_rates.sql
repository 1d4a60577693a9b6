WITH numbers AS (
  FROM {{judged applications}} WHERE role = 'numeric' AND NOT is_id AND value IS NOT NULL),
edges AS (
  SELECT column_name, quantile_cont(value, [0, .2, .4, .6, .8, 1]::DOUBLE[]) AS q
  FROM numbers GROUP BY ALL),
binned AS (
  SELECT *, len([edge FOR edge IN q[2:5] IF edge < value])::INT AS bin
  FROM numbers JOIN edges USING (column_name) WHERE list_unique(q) = 6)
SELECT column_name, bin, q[bin + 1] AS bin_low, q[bin + 2] AS bin_high, count(*) AS n_rows,
  count(target) AS target_count, avg(target) AS target_mean
FROM binned JOIN applications ON application_id = row_id GROUP BY ALL
