SELECT doc_id, IF(list_contains(markers, d.text), NULL, d.text) AS text,
  IF(list_contains(markers, d.lang), NULL, d.lang) AS lang, d.lang = 'en' AS is_english
FROM documents d, {{missing_markers}}
