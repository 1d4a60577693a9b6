SELECT * FROM (SELECT row_id AS application_id, column_name, merged FROM {{merged_loan_cells}})
PIVOT (max(merged) FOR column_name IN ('contract_type', 'gender', 'owns_car', 'owns_home',
  'flood_zone', 'income_type', 'education_type', 'family_status', 'housing_type', 'wall_material',
  'occupation_type', 'home_region', 'sector', 'clerk_note'))
