WITH fitted AS (FROM {{merged_loan_cells}} WHERE is_text AND role = 'categorical'),
arrived AS (
  SELECT column_name, level, count(*) AS n_messages
  FROM {{feed_cells}} SEMI JOIN fitted USING (column_name) WHERE level IS NOT NULL GROUP BY ALL)
SELECT column_name, level, n_messages,
  n_messages / (SELECT count(DISTINCT message_id) FROM application_feed) AS feed_share,
  coalesce(share, 0) AS fitted_share,
  n_messages / (SELECT count(DISTINCT message_id) FROM application_feed) >= 0.01
    AND fitted_share < 0.01 AS newly_frequent
FROM arrived LEFT JOIN (SELECT DISTINCT column_name, level, share FROM fitted)
  USING (column_name, level)
