SELECT passenger_id, length(full_name)::INT AS n_chars,
  len(string_split(full_name, ' '))::INT AS n_words, tokens, n_dr, title
FROM {{derived_passengers}}
