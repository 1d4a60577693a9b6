WITH texts AS (
  SELECT DISTINCT unnest([reviewed_at, enrolled_at]) AS raw FROM course_reviews),
as_iso AS (
  SELECT raw, regexp_replace(raw, '^(\d\d)/(\d\d)/(\d{4})$', '\3-\2-\1') AS reviewed_at FROM texts),
moments AS (SELECT raw, reviewed_ts AS ts FROM {{dated as_iso}}),
flagged AS (
  SELECT DISTINCT review_id, r.ts AS reviewed_ts, e.ts AS enrolled_ts,
    date_diff('month', e.ts, r.ts)::INT AS months_enrolled,
    IF(isnan(progress), NULL, progress) >= 100 AS finished, questions_asked > 0 AS asked
  FROM course_reviews
  LEFT JOIN moments r ON r.raw = reviewed_at LEFT JOIN moments e ON e.raw = enrolled_at)
SELECT *,
  IF(count(DISTINCT finished) OVER () = 2, coalesce(finished::INT, 2), NULL) AS finished_code,
  IF(count(DISTINCT asked) OVER () = 2, coalesce(asked::INT, 2), NULL) AS asked_code
FROM flagged
