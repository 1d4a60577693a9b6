WITH frequent AS (
  SELECT column_name, list(DISTINCT level ORDER BY level) AS levels
  FROM {{merged_loan_cells}} WHERE share >= 0.01 GROUP BY column_name)
SELECT column_name, role, IF(role = 'numeric', low_fence, NULL) AS low_fence,
  IF(role = 'numeric', high_fence, NULL) AS high_fence, min_value, max_value,
  IF(is_text, coalesce(levels, []), NULL) AS frequent_levels
FROM {{profile applications}} LEFT JOIN frequent USING (column_name)
WHERE NOT is_id AND column_name <> 'target'
