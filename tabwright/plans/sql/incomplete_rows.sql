SELECT * REPLACE (IF(isnan(age), NULL, age) AS age, IF(isnan(fare), NULL, fare) AS fare)
FROM passengers
WHERE passenger_id IN (SELECT row_id FROM {{cells passengers}} WHERE level IS NULL)
