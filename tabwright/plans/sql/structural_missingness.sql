WITH every_cell AS MATERIALIZED {{judged applications}},
groups AS (
  SELECT g.column_name, c.column_name AS by_column, count(*) AS n,
    avg((g.level IS NULL)::INT) AS rate, any_value(g.n_missing / g.total) AS p
  FROM every_cell g JOIN every_cell c USING (row_id)
  WHERE g.n_missing > 0 AND g.n_present > 0 AND c.role = 'categorical' AND NOT c.is_id
    AND g.column_name <> c.column_name
  GROUP BY g.column_name, c.column_name, c.level)
SELECT column_name, by_column, count(*)::INT AS n_groups, p AS missing_rate,
  min(rate) AS min_rate, max(rate) AS max_rate,
  sqrt(sum(n * (rate - p) ^ 2) / (sum(n) * p * (1 - p))) AS strength,
  bool_and(rate IN (0, 1)) AS structural
FROM groups GROUP BY column_name, by_column, p
