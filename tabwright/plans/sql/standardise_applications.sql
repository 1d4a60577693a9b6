WITH scaled AS (
  SELECT row_id, position, (value - mean) / stddev_pop(value) OVER own AS standard,
    (value - median(value) OVER own) / IF(q3 = q1, 1, q3 - q1) AS robust
  FROM {{judged applications}} WHERE role = 'numeric' AND NOT is_id
  WINDOW own AS (PARTITION BY position))
SELECT row_id AS application_id, list(standard ORDER BY position) AS standard_scaled,
  list(robust ORDER BY position) AS robust_scaled
FROM scaled GROUP BY row_id
