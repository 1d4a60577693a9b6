SELECT row_id AS message_id, column_name, (value - min_value) / span AS scaled,
  scaled * span + min_value AS restored
FROM {{feed_cells}} JOIN {{profile applications}} USING (column_name)
WHERE column_name IN ('amt_income', 'amt_credit', 'flag_mobile')
