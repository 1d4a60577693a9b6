SELECT ticket, count(*) AS n_rows, row_number() OVER (ORDER BY count(*) DESC, ticket) AS rank
FROM passengers WHERE ticket IS NOT NULL GROUP BY ticket
