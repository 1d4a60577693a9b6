-- The cells of each message, once, with the day of its change.
SELECT DISTINCT cells.*, changed_at::DATE AS day
FROM {{cells application_feed}} cells JOIN application_feed ON message_id = row_id
