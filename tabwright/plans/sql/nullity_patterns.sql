WITH patterns AS (
  SELECT string_agg((level IS NULL)::INT, '' ORDER BY position) AS pattern,
    count(*) FILTER (level IS NULL)::INT AS n_missing_columns
  FROM {{cells applications}} GROUP BY row_id)
SELECT *, count(*) AS n_rows, count(*) / (SELECT count(*) FROM applications) AS share
FROM patterns GROUP BY pattern, n_missing_columns
