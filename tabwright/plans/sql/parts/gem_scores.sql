-- The local outlier factor by its definition, from the distances of all pairs.
WITH points AS (
  SELECT gem_id, [carat, depth_pct, table_pct, price, length_mm, width_mm, height_mm] AS v
  FROM {{complete_gems}}),
edges AS (
  SELECT p.gem_id, o.gem_id AS other, list_distance(p.v, o.v) AS distance
  FROM points p JOIN points o ON p.gem_id <> o.gem_id
  QUALIFY row_number() OVER (PARTITION BY p.gem_id ORDER BY round(distance, 9), other) <= 20),
radii AS (SELECT gem_id AS other, max(distance) AS radius FROM edges GROUP BY gem_id),
densities AS (
  SELECT gem_id, 1 / (avg(greatest(distance, radius)) + 1e-10) AS density
  FROM edges JOIN radii USING (other) GROUP BY gem_id)
SELECT e.gem_id, -avg(o.density) / any_value(p.density) AS score
FROM edges e JOIN densities p ON p.gem_id = e.gem_id JOIN densities o ON o.gem_id = e.other
GROUP BY e.gem_id
