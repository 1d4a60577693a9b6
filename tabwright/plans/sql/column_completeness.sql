SELECT column_name, position, IF(is_text, 'string', lower(type)) AS data_type, n_missing, n_present,
  100 * n_missing / total AS percent_missing, n_present / total AS fraction_present,
  n_missing > 0 AS has_missing, row_number() OVER (ORDER BY n_missing DESC, position)::INT AS rank
FROM {{profile applications}} JOIN pragma_table_info('applications') ON name = column_name
