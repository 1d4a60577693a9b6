WITH flags AS (
  SELECT row_id, column_name, position, (level IS NULL)::INT AS flag
  FROM {{judged applications}} WHERE n_missing > 0 AND n_present > 0)
SELECT a.column_name AS column_a, b.column_name AS column_b,
  sum(a.flag * b.flag)::BIGINT AS n_both_missing, corr(a.flag, b.flag) AS r
FROM flags a JOIN flags b ON a.row_id = b.row_id AND a.position < b.position GROUP BY ALL
