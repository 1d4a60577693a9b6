SELECT * REPLACE (IF(isnan(age), NULL, age) AS age, IF(isnan(fare), NULL, fare) AS fare)
FROM passengers ORDER BY passenger_id LIMIT 5
