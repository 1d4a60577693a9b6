SELECT * FROM passengers
WHERE passenger_id NOT IN (SELECT row_id FROM {{cells passengers}} WHERE level IS NULL)
