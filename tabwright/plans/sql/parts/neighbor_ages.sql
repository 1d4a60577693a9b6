-- Ages filled from the five nearest passengers, judged by the given cells.
WITH levels AS (
  SELECT column_name, level AS hot FROM $table
  WHERE is_text AND role = 'categorical' AND level IS NOT NULL GROUP BY column_name, level
  QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY level) > 1),
features AS (
  SELECT row_id, column_name, '' AS hot, (value - min_value) / span AS x
  FROM $table WHERE NOT is_text AND NOT is_id
  UNION ALL
  SELECT row_id, column_name, hot, (level IS NOT DISTINCT FROM hot)::INT
  FROM $table JOIN levels USING (column_name)),
points AS (
  SELECT passenger_id, IF(isnan(age), NULL, age) AS age, list(x ORDER BY column_name, hot) AS v
  FROM passengers JOIN features ON row_id = passenger_id GROUP BY ALL),
pairs AS (
  SELECT p.passenger_id, o.passenger_id AS other, o.age,
    round(sqrt(len(p.v) * list_avg([pow(z[1] - z[2], 2) FOR z IN list_zip(p.v, o.v)])), 12) AS d
  FROM points p, points o WHERE p.age IS NULL AND o.age IS NOT NULL),
fills AS (
  SELECT passenger_id, list_avg(min_by(age, (d, other), 5)) AS fill
  FROM pairs WHERE d IS NOT NULL GROUP BY passenger_id)
SELECT passenger_id, age, coalesce(age, fill, avg(age) OVER ()) AS age_imputed,
  age IS NULL AS was_missing
FROM points LEFT JOIN fills USING (passenger_id)
