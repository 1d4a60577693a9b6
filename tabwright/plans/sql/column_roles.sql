SELECT table_name, column_name, position, role,
  role = 'categorical' AND NOT is_text AS numeric_but_categorical
FROM (SELECT 'passengers' AS table_name, * FROM {{profile passengers}}
  UNION ALL SELECT 'applications', * FROM {{profile applications}})
