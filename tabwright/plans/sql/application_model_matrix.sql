WITH features AS (
  SELECT *, IF(role = 'numeric', capped, value) AS x
  FROM {{merged_loan_cells}} WHERE NOT is_id AND column_name <> 'target'),
scaled AS (
  SELECT row_id, position,
    (x - min(x) OVER own) / coalesce(nullif(max(x) OVER own - min(x) OVER own, 0), 1) AS x
  FROM features WHERE NOT is_text WINDOW own AS (PARTITION BY position)),
levels AS (
  SELECT position, merged AS hot FROM features
  WHERE is_text AND role = 'categorical' AND merged IS NOT NULL GROUP BY position, merged
  QUALIFY row_number() OVER (PARTITION BY position ORDER BY merged) > 1),
number_lists AS (SELECT row_id, list(x ORDER BY position) AS numbers FROM scaled GROUP BY row_id),
indicator_lists AS (
  SELECT row_id, list((merged IS NOT DISTINCT FROM hot)::INT ORDER BY position, hot) AS indicators
  FROM features JOIN levels USING (position) GROUP BY row_id)
SELECT application_id, target, numbers, indicators
FROM number_lists JOIN indicator_lists USING (row_id) JOIN applications ON application_id = row_id
