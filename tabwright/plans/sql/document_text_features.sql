SELECT doc_id, length(text)::INT AS text_length, len(string_split(text, ' '))::INT AS n_words,
  len(tokens)::INT AS n_tokens, len([t FOR t IN tokens IF starts_with(t, 'Th')])::INT AS n_prefixed,
  nullif(regexp_extract(text, ' ([A-Za-z]+)\.', 1), '') AS first_match
FROM (SELECT *, regexp_extract_all(text, '[^\pZ\t-\r\x1c-\x1f\x85]+') AS tokens FROM documents)
