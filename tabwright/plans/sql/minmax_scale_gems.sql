SELECT * FROM (
  SELECT row_id AS gem_id, column_name, (value - min_value) / span AS scaled FROM {{judged gems}})
PIVOT (max(scaled) FOR column_name IN (
  'carat', 'depth_pct', 'table_pct', 'price', 'length_mm', 'width_mm', 'height_mm'))
