WITH fields AS (
  SELECT dataset, header[i] AS column_name, i::INT AS position, f[i] AS field
  FROM (SELECT *, unnest(range(1, len(header) + 1)) AS i FROM {{csv_rows}}))
SELECT dataset, column_name, position,
  CASE WHEN bool_and(regexp_full_match(field, '[+-]?\d+'))
         AND count(TRY_CAST(field AS BIGINT)) < count(field) THEN 'string'
       WHEN count(*) FILTER (regexp_full_match(field, '[+-]?\d+')) = count(*) THEN 'bigint'
       WHEN count(*) FILTER (NOT regexp_full_match(field, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'))
         = 0 THEN 'double'
       ELSE 'string' END AS inferred_type,
  count(*) AS n_rows, count(field) AS n_present
FROM fields GROUP BY ALL
