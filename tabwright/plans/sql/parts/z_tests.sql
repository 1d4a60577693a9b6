-- Adds z and its two-sided tail, which is integrated by the midpoint rule.
WITH scored AS (
  SELECT *, (x_a / nullif(n_a, 0) - x_b / nullif(n_b, 0)) / nullif(sqrt(
    (x_a + x_b) / (n_a + n_b) * (1 - (x_a + x_b) / (n_a + n_b)) * (1 / n_a + 1 / n_b)), 0) AS z
  FROM $table)
SELECT *, round(
  list_sum([exp(-pow(abs(z) + (i + 0.5) / 4000, 2) / 2) FOR i IN range(28000)])
    / 4000 * sqrt(2 / pi()), 4) AS p_value
FROM scored
