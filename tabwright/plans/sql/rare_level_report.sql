WITH staged AS (
  SELECT stage, column_name, IF(stage = 'before', level, merged) AS level, total, target
  FROM {{merged_loan_cells}} JOIN applications ON application_id = row_id,
    (VALUES ('before'), ('after')) stages(stage)
  WHERE role = 'categorical' AND NOT is_id AND merged IS NOT NULL)
SELECT stage, column_name, level, count(*) OVER (PARTITION BY stage, column_name)::INT AS n_levels,
  count(*) AS n_rows, count(*) / any_value(total) AS ratio, avg(target) AS target_mean
FROM staged GROUP BY stage, column_name, level
