WITH sides AS (
  SELECT column_name, n_missing AS n_a, count(*) FILTER (level IS NULL AND target = 1) AS x_a,
    n_present AS n_b, count(level) FILTER (target = 1) AS x_b
  FROM {{judged applications}} JOIN applications ON application_id = row_id
  WHERE n_missing > 0 AND n_present > 0 AND column_name <> 'target' GROUP BY ALL)
SELECT * FROM {{z_tests sides}}
