WITH tested AS (
    SELECT table_name, column_name
    FROM information_schema.columns
    WHERE table_name = 'raw_base' AND column_name IN ('gen', 'height_meters', 'weight_kilograms')
        OR table_name = 'raw_battle' AND column_name NOT IN ('id', 'abilities')
        OR table_name = 'raw_repro' AND column_name = 'egg_steps'
),
judged AS (
    SELECT
        *,
        try_cast(cell AS DOUBLE) AS number,
        CASE WHEN column_name = 'gen' THEN number BETWEEN 1 AND 9
            WHEN column_name LIKE 'type%' THEN cell IN [upper(name[1]) || name[2:] FOR name IN ${_types}]
            WHEN column_name LIKE '%weakness' THEN number IN (0, 0.25, 0.5, 1, 2, 4)
            WHEN table_name = 'raw_battle' THEN number BETWEEN 1 AND 255
            ELSE number > 0 END AS passes
    FROM (${_source_cells})
)
SELECT
    table_name,
    column_name,
    count(data_type) AS total_rows,
    count(data_type) - count(cell) AS null_rows,
    count(cell) FILTER (NOT passes) AS failed_rows,
    count(DISTINCT id) FILTER (cell IS NOT NULL AND NOT passes) AS failed_ids
FROM tested
LEFT JOIN judged USING (table_name, column_name)
GROUP BY ALL
