SELECT * FROM (
  SELECT row_id AS passenger_id, column_name, IF(role = 'numeric', capped, value) AS result
  FROM {{judged passengers}})
PIVOT (max(result) FOR column_name IN ('survived', 'pclass', 'age', 'sibsp', 'parch', 'fare'))
