SELECT column_name, row_number() OVER (PARTITION BY column_name ORDER BY min(row_id)) AS position,
  level, min(row_id) AS first_id
FROM {{cells passengers}} WHERE column_name IN ('embarked', 'cabin') GROUP BY column_name, level
