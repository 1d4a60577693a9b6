SELECT review_id, ts AS reviewed_ts, year(ts)::INT AS year, month(ts)::INT AS month,
  day(ts)::INT AS day, dayname(ts) AS day_name, hour(ts)::INT AS hour, minute(ts)::INT AS minute,
  second(ts)::INT AS second, dayofyear(ts)::INT AS day_of_year,
  day(last_day(ts))::INT AS days_in_month,
  date_diff('year', ts, DATE '2025-01-01')::INT AS year_diff,
  date_diff('month', ts, DATE '2025-01-01')::INT AS month_diff
FROM (SELECT *, reviewed_ts AS ts FROM {{dated course_reviews}})
WHERE ts IS NOT NULL OR coalesce(reviewed_at, '') = ''
