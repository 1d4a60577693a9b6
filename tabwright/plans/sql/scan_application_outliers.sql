SELECT column_name, n_present, low_fence, high_fence, count(*) FILTER (below) AS n_below,
  count(*) FILTER (above) AS n_above, bool_or(below OR above) AS has_outliers
FROM {{judged applications}} WHERE role = 'numeric' AND NOT is_id GROUP BY ALL
