SELECT row_id AS application_id, column_name, value, IF(below, 'low', 'high') AS side
FROM {{judged applications}} WHERE role = 'numeric' AND NOT is_id AND (below OR above)
