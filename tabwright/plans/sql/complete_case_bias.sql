WITH marked AS (
  SELECT *, bool_and(level IS NOT NULL) OVER (PARTITION BY row_id) AS complete
  FROM {{cells passengers}})
SELECT column_name, count(value) AS n_all, avg(value) AS mean_all,
  count(*) FILTER (complete) AS n_complete, avg(value) FILTER (complete) AS mean_complete,
  avg(value) FILTER (NOT complete) AS mean_dropped
FROM marked WHERE NOT is_text AND position > 1 GROUP BY ALL
