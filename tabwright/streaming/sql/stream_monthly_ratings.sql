SELECT course_id, year(reviewed_ts)::INT AS year, month(reviewed_ts)::INT AS month,
  count(*) AS n_reviews, count(IF(isnan(rating), NULL, rating)) AS rating_count,
  avg(IF(isnan(rating), NULL, rating)) AS rating_mean
FROM (SELECT DISTINCT * FROM {{dated course_reviews}})
WHERE course_id IS NOT NULL AND reviewed_ts IS NOT NULL GROUP BY ALL
