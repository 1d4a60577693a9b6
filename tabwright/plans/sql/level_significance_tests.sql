WITH every_cell AS (FROM {{judged applications}} WHERE role = 'categorical'),
sides AS {{level_sides every_cell}}
SELECT * FROM {{z_tests sides}}
