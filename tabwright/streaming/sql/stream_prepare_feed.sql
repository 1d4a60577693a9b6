WITH scaled AS (
  SELECT row_id, column_name, greatest(min_value, low_fence) AS low,
    value * 0 + (least(greatest(value, low_fence), high_fence) - low)
      / coalesce(nullif(least(max_value, high_fence) - low, 0), 1) AS x
  FROM {{feed_cells}} JOIN {{profile applications}} USING (column_name)),
frequent AS (
  SELECT level FROM {{merged_loan_cells}} WHERE column_name = 'occupation_type' AND share >= 0.01),
codes AS (
  SELECT label, (row_number() OVER (ORDER BY label NULLS LAST) - 1)::INT AS owns_car_code
  FROM (SELECT owns_car AS label FROM applications UNION SELECT NULL))
SELECT DISTINCT message_id, application_id, i.x AS income_scaled, c.x AS credit_scaled,
  IF(occupation_type IS NULL OR occupation_type IN (FROM frequent), occupation_type, 'Rare')
    AS occupation_type,
  owns_car_code, (IF(isnan(score_3), NULL, score_3) IS NULL)::INT AS score_3_na_flag
FROM application_feed
JOIN scaled i ON i.row_id = message_id AND i.column_name = 'amt_income'
JOIN scaled c ON c.row_id = message_id AND c.column_name = 'amt_credit'
LEFT JOIN codes ON owns_car IS NOT DISTINCT FROM label
