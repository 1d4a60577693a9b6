WITH chosen AS (FROM {{judged passengers}} WHERE NOT is_id AND n_distinct BETWEEN 3 AND 10),
levels AS (
  SELECT column_name, level AS hot,
    row_number() OVER (PARTITION BY column_name ORDER BY value, level) AS place
  FROM chosen WHERE level IS NOT NULL GROUP BY column_name, value, level)
SELECT row_id AS passenger_id,
  list((level IS NOT DISTINCT FROM hot)::INT ORDER BY position, place) AS indicators,
  coalesce(list(column_name || '_' || hot ORDER BY position) FILTER (level = hot), []) AS hot_names
FROM chosen JOIN levels USING (column_name) WHERE place > 1 GROUP BY row_id
