-- Every value of the three sources and the wide table as text, with the column that it stands in.
SELECT
    table_name,
    row_id AS id,
    column_name,
    ordinal_position,
    data_type,
    if(data_type = 'DOUBLE' AND cell = '-0.0', '0.0', cell) AS cell
FROM (
    SELECT 'raw_base' AS table_name, id AS row_id, COLUMNS(*)::VARCHAR FROM raw_base
    UNION ALL BY NAME SELECT 'raw_battle' AS table_name, id AS row_id, COLUMNS(*)::VARCHAR FROM raw_battle
    UNION ALL BY NAME SELECT 'raw_repro' AS table_name, id AS row_id, COLUMNS(*)::VARCHAR FROM raw_repro
    UNION ALL BY NAME SELECT 'raw_creatures' AS table_name, id AS row_id, COLUMNS(*)::VARCHAR FROM raw_creatures
) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (table_name, row_id))))
JOIN information_schema.columns USING (table_name, column_name)
