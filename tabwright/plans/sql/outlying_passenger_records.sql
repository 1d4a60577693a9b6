WITH outliers AS (
  SELECT row_id, column_name, position, count(*) OVER (PARTITION BY column_name) <= 10
    OR row_number() OVER (PARTITION BY column_name ORDER BY row_id) <= 5 AS shown
  FROM {{judged passengers}} WHERE NOT is_id AND role = 'numeric' AND (below OR above)),
faults AS (
  SELECT row_id AS passenger_id, list(column_name ORDER BY position) AS outlier_columns,
    coalesce(list(column_name ORDER BY position) FILTER (shown), []) AS previewed_in
  FROM outliers GROUP BY row_id)
SELECT * REPLACE (IF(isnan(age), NULL, age) AS age, IF(isnan(fare), NULL, fare) AS fare)
FROM passengers JOIN faults USING (passenger_id)
