SELECT column_a, column_b, n_pairs, r FROM {{loan_correlations}}
