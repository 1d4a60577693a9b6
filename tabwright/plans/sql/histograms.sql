WITH bins AS (
  SELECT column_name, bin::INT AS bin, IF(n_distinct = 1, 0.5, 0)::DOUBLE AS margin,
    min_value - margin AS low, max_value + margin AS high,
    low + bin * ((high - low) / 20) AS bin_low,
    IF(bin = 19, high, low + (bin + 1) * ((high - low) / 20)) AS bin_high
  FROM {{profile applications}}, range(20) numbers(bin)
  WHERE NOT is_text AND NOT is_id AND n_present > 0)
SELECT b.column_name, bin, bin_low, bin_high, count(value) AS n_rows
FROM bins b LEFT JOIN {{cells applications}} c
  ON c.column_name = b.column_name AND value >= bin_low AND value < IF(bin = 19, 'inf', bin_high)
GROUP BY ALL
