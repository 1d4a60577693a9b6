-- One row per column: counts, extremes, quartiles, fences and role.
SELECT column_name, position, is_text, ends_with(column_name, '_id') AS is_id,
  count(*) AS total, count(level) AS n_present, total - n_present AS n_missing,
  IF(is_text, count(DISTINCT level), count(DISTINCT value)) AS n_distinct,
  min(value) AS min_value, max(value) AS max_value, avg(value) AS mean,
  IF(max_value = min_value, 1, max_value - min_value) AS span,
  quantile_cont(value, 0.25::DOUBLE) AS q1, quantile_cont(value, 0.75::DOUBLE) AS q3,
  q1 - 1.5 * (q3 - q1) AS low_fence, q3 + 1.5 * (q3 - q1) AS high_fence,
  CASE WHEN is_text THEN IF(n_distinct <= 20, 'categorical', 'high_cardinality')
       ELSE IF(n_distinct < 10, 'categorical', 'numeric') END AS role
FROM {{cells $table}}
GROUP BY column_name, position, is_text
