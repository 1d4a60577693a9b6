SELECT (row_number() OVER (ORDER BY score) - 1)::INT AS rank, score
FROM {{gem_scores}} QUALIFY rank <= 50
