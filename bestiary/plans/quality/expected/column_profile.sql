WITH cells AS (
    SELECT
        table_name,
        column_name,
        cell,
        true AS is_cell,
        if(data_type IN ('VARCHAR', 'BOOLEAN'), NULL, nullif(try_cast(cell AS DOUBLE), 'NaN'::DOUBLE)) AS number
    FROM (${_source_cells})
)
SELECT
    table_name,
    column_name,
    ordinal_position::INTEGER AS ordinal,
    count(is_cell) AS total_rows,
    count(is_cell) - count(cell) AS null_rows,
    count(DISTINCT cell) AS distinct_values,
    min(number) AS min_number,
    max(number) AS max_number,
    max(length(cell)) FILTER (data_type = 'VARCHAR') AS max_length
FROM information_schema.columns
LEFT JOIN cells USING (table_name, column_name)
WHERE table_name IN ('raw_base', 'raw_battle', 'raw_repro')
GROUP BY ALL
