WITH vocabulary AS (
  SELECT decoded, row_number() OVER (ORDER BY decoded NULLS LAST) - 1 AS code
  FROM (SELECT occupation_type AS decoded FROM applications UNION SELECT NULL))
SELECT DISTINCT message_id, code, decoded
FROM application_feed LEFT JOIN vocabulary ON occupation_type IS NOT DISTINCT FROM decoded
