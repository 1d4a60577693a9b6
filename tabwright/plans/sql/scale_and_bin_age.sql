WITH ages AS (SELECT passenger_id, IF(isnan(age), NULL, age) AS age FROM passengers),
edges AS (SELECT quantile_cont(age, [0, .2, .4, .6, .8, 1]::DOUBLE[]) AS q FROM ages)
SELECT passenger_id, (age - q[1]) / (q[6] - q[1]) AS age_scaled,
  list_sum([(edge < age)::INT FOR edge IN q[2:5]])::INT AS age_bin,
  q[age_bin + 1] AS bin_low, q[age_bin + 2] AS bin_high
FROM ages, edges
