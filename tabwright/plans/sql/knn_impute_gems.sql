WITH measures AS (
  SELECT *, (value - min_value) / span AS x FROM {{judged gems}} WHERE NOT is_text AND NOT is_id),
gaps AS (FROM measures WHERE value IS NULL),
pairs AS (
  SELECT p.row_id, o.row_id AS other, round(sqrt(7 * avg(pow(p.x - o.x, 2))), 12) AS d
  FROM measures p JOIN measures o USING (column_name)
  WHERE p.row_id IN (SELECT row_id FROM gaps) GROUP BY ALL),
donors AS (
  SELECT g.row_id, g.column_name, min_by(o.value, (d, other), 5) AS given
  FROM gaps g JOIN pairs USING (row_id)
  JOIN measures o ON o.row_id = other AND o.column_name = g.column_name
  WHERE d IS NOT NULL AND o.value IS NOT NULL GROUP BY ALL)
SELECT row_id AS gem_id, column_name, coalesce(list_avg(given), mean) AS imputed_value,
  coalesce(len(given), 0)::INT AS n_donors
FROM gaps LEFT JOIN donors USING (row_id, column_name)
