WITH counted AS (
  SELECT *, len(string_split(regexp_replace(line_text, '"[^"]*"', '', 'g'), ','))::INT AS n
  FROM csv_lines)
SELECT l.file_id, l.line_no, l.dataset,
  CASE WHEN l.line_text = '' THEN 'empty'
       WHEN len(string_split(l.line_text, '"')) % 2 = 0 THEN 'open_quote'
       WHEN l.n > h.n THEN 'too_many_fields' WHEN l.n < h.n THEN 'too_few_fields' END AS fault,
  CASE WHEN fault LIKE 'too%' THEN l.n END AS n_fields, h.n AS n_expected
FROM counted l JOIN counted h ON h.file_id = l.file_id AND h.line_no = 1
WHERE l.line_no > 1 AND fault IS NOT NULL
