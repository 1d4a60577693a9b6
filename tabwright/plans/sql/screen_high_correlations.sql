SELECT column_b AS drop_column, column_a AS partner, abs(r) AS abs_corr
FROM {{loan_correlations}} WHERE abs(r) > 0.92
