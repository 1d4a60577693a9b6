SELECT passenger_id, ticket, dense_rank() OVER (ORDER BY ticket NULLS LAST) - 1 AS code
FROM passengers
