SELECT row_id AS application_id, column_name,
  (dense_rank() OVER (PARTITION BY column_name ORDER BY level NULLS LAST) - 1)::INT AS code
FROM {{judged applications}} WHERE is_text AND n_distinct = 2
