WITH merged AS (
  SELECT * REPLACE (
    IF(title IS NOT NULL AND count(*) OVER (PARTITION BY title) / count(*) OVER () < 0.01,
      'Rare', title) AS title)
  FROM {{derived_passengers}}),
filled AS (
  SELECT *, coalesce(age, avg(age) FILTER (title IS NOT NULL) OVER (PARTITION BY title)) AS a,
    IF(isnan(fare), NULL, fare) AS f
  FROM merged),
quartiles AS (
  SELECT quantile_cont(a, [.25, .75]::DOUBLE[]) AS qa, quantile_cont(f, [.25, .75]::DOUBLE[]) AS qf
  FROM filled),
capped AS (
  SELECT *,
    a * 0 + least(greatest(a, qa[1] - 1.5 * (qa[2] - qa[1])), qa[2] + 1.5 * (qa[2] - qa[1])) AS ca,
    f * 0 + least(greatest(f, qf[1] - 1.5 * (qf[2] - qf[1])), qf[2] + 1.5 * (qf[2] - qf[1])) AS cf
  FROM filled, quartiles)
SELECT passenger_id, survived, title,
  (dense_rank() OVER (ORDER BY title NULLS LAST) - 1)::INT AS title_code,
  (dense_rank() OVER (ORDER BY sex NULLS LAST) - 1)::INT AS sex_code,
  (ca - min(ca) OVER ()) / coalesce(nullif(max(ca) OVER () - min(ca) OVER (), 0), 1) AS age_scaled,
  (cf - min(cf) OVER ()) / coalesce(nullif(max(cf) OVER () - min(cf) OVER (), 0), 1) AS fare_scaled,
  family_size
FROM capped
