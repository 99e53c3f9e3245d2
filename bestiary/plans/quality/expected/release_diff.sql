WITH value_sets AS (
    SELECT table_name, id, column_name, list(DISTINCT cell ORDER BY cell) AS cells
    FROM (${_source_cells})
    WHERE id IS NOT NULL AND column_name != 'steel_weakness'
    GROUP BY ALL
),
compared AS (
    SELECT table_name AS source_table, column_name, ordinal_position
    FROM information_schema.columns
    WHERE table_name IN ('raw_base', 'raw_battle', 'raw_repro')
),
older AS (FROM value_sets JOIN compared USING (column_name) WHERE table_name = source_table),
newer AS (FROM value_sets JOIN compared USING (column_name) WHERE table_name = 'raw_creatures')
SELECT
    source_table,
    id,
    CASE WHEN count(older.cells) = 0 THEN 'added' WHEN count(newer.cells) = 0 THEN 'removed' ELSE 'changed' END
        AS change_kind,
    if(change_kind = 'changed', string_agg(column_name, ',' ORDER BY ordinal_position), NULL) AS changed_columns
FROM older
FULL JOIN newer USING (source_table, id, column_name, ordinal_position)
WHERE older.cells IS DISTINCT FROM newer.cells
GROUP BY source_table, id
