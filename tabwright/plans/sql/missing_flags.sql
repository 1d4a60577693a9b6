SELECT row_id AS application_id, list((level IS NULL)::INT ORDER BY position) AS flags,
  count(*) FILTER (level IS NULL)::INT AS n_missing
FROM {{judged applications}} WHERE n_present < total GROUP BY row_id
