SELECT column_name, position, n_missing AS n_miss,
  round_even(n_missing / total * 100 * 100, 0) / 100 AS ratio,
  row_number() OVER (ORDER BY n_missing DESC, position)::INT AS rank
FROM {{profile passengers}} WHERE n_missing > 0
