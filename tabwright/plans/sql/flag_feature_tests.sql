WITH flags AS (
  SELECT survived, has_cabin = 1 AS has_cabin, is_alone = 'YES' AS is_alone,
    CASE WHEN n_dr <= 1 THEN n_dr = 1 END AS name_dr
  FROM {{derived_passengers}}),
sides AS (
  SELECT feature, count(*) FILTER (in_a) AS n_a, count(*) FILTER (in_a AND survived = 1) AS x_a,
    count(*) FILTER (NOT in_a) AS n_b, count(*) FILTER (NOT in_a AND survived = 1) AS x_b
  FROM flags UNPIVOT INCLUDE NULLS (in_a FOR feature IN (has_cabin, is_alone, name_dr))
  GROUP BY ALL)
SELECT * FROM {{z_tests sides}}
