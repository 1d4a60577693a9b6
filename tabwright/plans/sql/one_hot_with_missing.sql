WITH chosen AS (FROM {{cells passengers}} WHERE column_name IN ('sex', 'embarked')),
levels AS (
  SELECT column_name, level AS hot FROM chosen UNION SELECT column_name, NULL FROM chosen)
SELECT row_id AS passenger_id,
  list((level IS NOT DISTINCT FROM hot)::INT ORDER BY position, hot NULLS LAST) AS indicators,
  list(column_name || '_' || coalesce(hot, 'nan') ORDER BY position)
    FILTER (level IS NOT DISTINCT FROM hot) AS hot_names
FROM chosen JOIN levels USING (column_name) GROUP BY row_id
