SELECT column_name, n_distinct, n_distinct + (n_missing > 0)::INT AS n_distinct_with_missing,
  is_text AND n_distinct = 2 AS is_binary, n_distinct BETWEEN 3 AND 10 AS is_one_hot
FROM {{profile applications}}
