WITH measures AS (
  FROM {{cells gems}} JOIN {{gem_scores}} ON gem_id = row_id WHERE NOT is_text AND position > 1),
usual AS (
  SELECT column_name, quantile_cont(value, [.01, .5, .99]::DOUBLE[]) AS q
  FROM measures GROUP BY ALL)
SELECT gem_id, column_name, score, value, q[1] AS p01, q[2] AS p50, q[3] AS p99,
  value NOT BETWEEN p01 AND p99 AS is_extreme
FROM measures JOIN usual USING (column_name) WHERE score < -1.5
