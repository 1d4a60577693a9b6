WITH measures AS (
  FROM {{cells gems}} JOIN {{gem_scores}} ON gem_id = row_id WHERE NOT is_text AND position > 1),
quartiles AS (
  SELECT column_name, quantile_cont(value, [.25, .75]::DOUBLE[]) AS q FROM measures GROUP BY ALL),
verdicts AS (
  SELECT gem_id, score < -1.5 AS density_outlier,
    bool_or(value NOT BETWEEN q[1] - 1.5 * (q[2] - q[1]) AND q[2] + 1.5 * (q[2] - q[1]))
      AS fence_outlier
  FROM measures JOIN quartiles USING (column_name) GROUP BY ALL)
SELECT fence_outlier, density_outlier, count(*) AS n_gems FROM verdicts GROUP BY ALL
