-- One row per cell: its text as level and its number as value, both null if it is missing.
SELECT row_id, column_name, (cid + 1)::INT AS position, type = 'VARCHAR' AS is_text,
  CASE WHEN type IN ('BIGINT', 'DOUBLE') THEN nullif(TRY_CAST(raw AS DOUBLE), 'NaN') END AS value,
  CASE WHEN type <> 'DOUBLE' THEN raw
       WHEN value IS NOT NULL THEN regexp_replace(raw, '\.0$', '') END AS level
FROM (SELECT #1 AS row_id, COLUMNS(*)::VARCHAR FROM $table)
  UNPIVOT INCLUDE NULLS (raw FOR column_name IN (COLUMNS(* EXCLUDE (row_id))))
JOIN pragma_table_info('$table') ON name = column_name
