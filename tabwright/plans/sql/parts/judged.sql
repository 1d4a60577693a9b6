-- Each cell beside its column's profile, with the value that capping gives it.
SELECT *, value < low_fence AS below, value > high_fence AS above,
  CASE WHEN below THEN low_fence WHEN above THEN high_fence ELSE value END AS capped
FROM {{cells $table}} JOIN {{profile $table}} USING (column_name, position, is_text)
