SELECT column_name, level, count(*) AS n_rows, 100 * count(*) / any_value(total) AS percent
FROM {{judged applications}}
WHERE role = 'categorical' AND NOT is_id AND level IS NOT NULL GROUP BY ALL
