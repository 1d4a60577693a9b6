SELECT title, avg(survived) AS survived_mean, count(age) AS age_count, avg(age) AS age_mean
FROM {{derived_passengers}} WHERE title IS NOT NULL GROUP BY ALL
