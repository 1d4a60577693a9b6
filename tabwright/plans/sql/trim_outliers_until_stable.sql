WITH RECURSIVE passes AS (
  SELECT column_name, 0 AS round_no, NULL::BIGINT AS n_before, NULL::DOUBLE AS low_fence,
    NULL::DOUBLE AS high_fence, list(value) AS kept
  FROM {{cells applications}} WHERE starts_with(column_name, 'amt_') AND value IS NOT NULL
  GROUP BY column_name
  UNION ALL
  SELECT column_name, round_no + 1, len(kept), low, high,
    [x FOR x IN kept IF x BETWEEN low AND high]
  FROM (
    SELECT *, list_aggregate(kept, 'quantile_cont', [.25, .75]::DOUBLE[]) AS q,
      q[1] - 1.5 * (q[2] - q[1]) AS low, q[2] + 1.5 * (q[2] - q[1]) AS high
    FROM passes WHERE n_before IS DISTINCT FROM len(kept)))
SELECT * EXCLUDE (kept), n_before - len(kept) AS n_removed FROM passes WHERE round_no > 0
