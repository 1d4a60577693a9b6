-- Each level of the given loan cells as group a, and its column's other given levels as group b.
WITH own AS (
  SELECT column_name, level, count(*) AS n_a, count(*) FILTER (target = 1) AS x_a
  FROM $table JOIN applications ON application_id = row_id
  WHERE is_text AND level IS NOT NULL GROUP BY ALL)
SELECT *, (sum(n_a) OVER (PARTITION BY column_name) - n_a)::BIGINT AS n_b,
  (sum(x_a) OVER (PARTITION BY column_name) - x_a)::BIGINT AS x_b
FROM own
