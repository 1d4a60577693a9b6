WITH lines AS (
  SELECT doc_id, source, line, position, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS bare
  FROM (SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS position
        FROM (SELECT doc_id, source, string_split(text, chr(10)) AS parts FROM documents))
), widespread AS (
  SELECT bare, true AS goes FROM lines WHERE bare != '' GROUP BY bare HAVING count(DISTINCT source) >= 5
), cleaned AS (
  SELECT doc_id, coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (goes IS NULL), '') AS text,
         count(*) AS n_lines, count(goes) AS n_removed
  FROM lines LEFT JOIN widespread USING (bare) GROUP BY doc_id
)
SELECT doc_id, source, cleaned.text, coalesce(n_lines, 0)::INTEGER AS n_lines, coalesce(n_removed, 0)::INTEGER AS n_removed
FROM documents LEFT JOIN cleaned USING (doc_id)
