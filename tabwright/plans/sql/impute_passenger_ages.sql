WITH every_cell AS {{judged passengers}}
SELECT * FROM {{neighbor_ages every_cell}}
