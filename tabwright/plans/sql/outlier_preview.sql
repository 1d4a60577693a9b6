SELECT column_name, row_id AS gem_id, value, count(*) OVER (PARTITION BY column_name) AS n_outliers
FROM {{judged gems}} WHERE NOT is_id AND (below OR above)
QUALIFY n_outliers <= 10 OR row_number() OVER (PARTITION BY column_name ORDER BY row_id) <= 5
