WITH reviews AS (SELECT f, f[4] AS reviewed_at FROM {{csv_rows}} WHERE dataset = 'course_reviews')
SELECT f[1]::BIGINT AS review_id, f[2]::BIGINT AS course_id, f[3]::DOUBLE AS rating, reviewed_ts,
  f[5] AS enrolled_at, f[6]::DOUBLE AS progress, f[7]::BIGINT AS questions_asked,
  f[8]::BIGINT AS questions_answered
FROM {{dated reviews}}
WHERE (reviewed_at IS NULL OR reviewed_ts IS NOT NULL)
  AND len([i FOR i IN [1, 2, 7, 8] IF NOT regexp_full_match(f[i], '[+-]?\d+')]) = 0
  AND len([i FOR i IN [3, 6]
    IF NOT regexp_full_match(f[i], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')]) = 0
