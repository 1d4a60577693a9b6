SELECT feature, level, count(survived) AS target_count, avg(survived) AS target_mean
FROM (SELECT * REPLACE (has_cabin::VARCHAR AS has_cabin) FROM {{derived_passengers}})
  UNPIVOT (level FOR feature IN (has_cabin, is_alone, sex_cat, age_pclass_cut))
GROUP BY ALL
