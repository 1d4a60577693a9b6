-- Each loan cell with the level that it has once text under 1% of all rows is merged.
SELECT *, count(level) OVER (PARTITION BY column_name, level) / total AS share,
  IF(is_text AND level IS NOT NULL AND share < 0.01, 'Rare', level) AS merged
FROM {{judged applications}}
