SELECT day, column_name, count(*) AS n_messages, count(*) - count(level) AS n_miss,
  100 * n_miss / n_messages AS percent_missing
FROM {{feed_cells}} WHERE day IS NOT NULL GROUP BY day, column_name HAVING n_miss > 0
