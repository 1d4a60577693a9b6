-- The structurally sound lines as lists of fields, with null for the missing markers.
WITH split AS (
  SELECT *, [IF(starts_with(f, '"'), replace(f[2:-2], '""', '"'), f)
    FOR f IN regexp_extract_all(line_text || ',', '((?:[^,"]|"[^"]*")*),', 1)] AS fields
  FROM csv_lines
  WHERE line_text <> '' AND len(string_split(line_text, '"')) % 2 = 1)
SELECT l.dataset, h.fields AS header,
  [IF(list_contains(markers, x), NULL, x) FOR x IN l.fields] AS f
FROM split l JOIN split h ON h.file_id = l.file_id AND h.line_no = 1, {{missing_markers}}
WHERE l.line_no > 1 AND len(l.fields) <= len(h.fields)
