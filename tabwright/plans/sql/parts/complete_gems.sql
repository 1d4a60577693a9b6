SELECT gem_id, carat, depth_pct, table_pct, price, length_mm, width_mm, height_mm
FROM gems
WHERE NOT isnan(carat + depth_pct + table_pct + price + length_mm + width_mm + height_mm)
