WITH measures AS (
  FROM {{cells gems}} SEMI JOIN {{complete_gems}} ON gem_id = row_id
  WHERE NOT is_text AND position > 1),
settings AS (
  SELECT column_name, 'quartiles' AS setting, quantile_cont(value, [.25, .75]::DOUBLE[]) AS q
  FROM measures GROUP BY ALL
  UNION ALL
  SELECT column_name, 'wide', quantile_cont(value, [.05, .95]::DOUBLE[])
  FROM measures GROUP BY ALL),
fences AS (
  SELECT column_name, setting, q[1] AS q_low, q[2] AS q_high,
    q_low - 1.5 * (q_high - q_low) AS low_fence, q_high + 1.5 * (q_high - q_low) AS high_fence
  FROM settings)
SELECT fences.*, count(*) FILTER (value < low_fence OR value > high_fence) AS n_outliers
FROM fences JOIN measures USING (column_name) GROUP BY ALL
