-- Reviews with their parsed time, which is null unless the text is valid.
SELECT *, CASE WHEN regexp_full_match(reviewed_at, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):\d\d:\d\d)?')
  AND reviewed_at >= '0001' THEN TRY_CAST(reviewed_at AS TIMESTAMP) END AS reviewed_ts
FROM $table
