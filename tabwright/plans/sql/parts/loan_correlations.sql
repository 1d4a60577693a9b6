WITH numbers AS (
  FROM {{cells applications}} WHERE NOT is_text AND NOT ends_with(column_name, '_id'))
SELECT a.column_name AS column_a, b.column_name AS column_b, count(a.value + b.value) AS n_pairs,
  nullif(corr(a.value, b.value), 'NaN') AS r
FROM numbers a JOIN numbers b ON a.row_id = b.row_id AND a.position < b.position
GROUP BY ALL
