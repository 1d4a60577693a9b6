WITH all_columns AS (
  SELECT 'passengers' AS table_name, * FROM {{profile passengers}}
  UNION ALL SELECT 'applications', * FROM {{profile applications}}
  UNION ALL SELECT 'gems', * FROM {{profile gems}}
  UNION ALL SELECT 'course_reviews', * FROM {{profile course_reviews}})
SELECT table_name, max(total) AS n_rows, count(*)::INT AS n_columns,
  sum(n_missing)::BIGINT AS n_missing_cells, n_missing_cells > 0 AS has_missing
FROM all_columns GROUP BY table_name
