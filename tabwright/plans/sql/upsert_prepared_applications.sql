WITH newest AS (
  FROM (FROM application_feed UNION ALL BY NAME FROM applications)
  QUALIFY row_number() OVER (PARTITION BY application_id
    ORDER BY changed_at DESC NULLS LAST, message_id DESC NULLS LAST) = 1),
fences AS {{profile applications}},
frequent AS (
  SELECT level FROM {{merged_loan_cells}} WHERE column_name = 'income_type' AND share >= 0.01)
SELECT application_id, message_id, target,
  IF(isnan(amt_income), NULL, amt_income) * 0
    + least(greatest(amt_income, i.low_fence), i.high_fence) AS amt_income,
  IF(isnan(amt_credit), NULL, amt_credit) * 0
    + least(greatest(amt_credit, c.low_fence), c.high_fence) AS amt_credit,
  IF(income_type IS NULL OR income_type IN (FROM frequent), income_type, 'Rare') AS income_type
FROM newest, fences i, fences c WHERE i.column_name = 'amt_income' AND c.column_name = 'amt_credit'
