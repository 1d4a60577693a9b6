WITH fields AS (
  SELECT DISTINCT review_id, IF(isnan(rating), NULL, rating) AS rating,
    year(reviewed_ts)::VARCHAR AS year, month(reviewed_ts)::VARCHAR AS month,
    dayname(reviewed_ts) AS day_name, hour(reviewed_ts)::VARCHAR AS hour
  FROM {{dated course_reviews}})
SELECT feature, level, count(*) AS n_reviews, count(rating) AS rating_count,
  avg(rating) AS rating_mean
FROM fields UNPIVOT (level FOR feature IN (year, month, day_name, hour)) GROUP BY ALL
