WITH rare_cells AS (FROM {{merged_loan_cells}} WHERE share < 0.01),
sides AS {{level_sides rare_cells}}
SELECT * FROM {{z_tests sides}}
