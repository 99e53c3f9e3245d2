WITH instants AS (
    SELECT id, changed_at, is_delete, COLUMNS(* EXCLUDE (id, change_id, changed_at, received_at, is_delete))::VARCHAR
    FROM creature_changes
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, changed_at ORDER BY change_id DESC) = 1
    UNION ALL BY NAME
    SELECT id, false AS is_delete, COLUMNS(* EXCLUDE (id))::VARCHAR
    FROM (SELECT DISTINCT * FROM raw_creatures WHERE id IS NOT NULL)
    QUALIFY count(*) OVER (PARTITION BY id) = 1
),
cells AS (
    SELECT * REPLACE (if(cell = '-0.0' AND column_name SIMILAR TO '.*_(weakness|ratio)', '0.0', cell) AS cell)
    FROM instants UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (id, changed_at, is_delete))))
),
edited AS (
    FROM cells
    WINDOW in_time AS (PARTITION BY id, column_name ORDER BY changed_at NULLS FIRST)
    QUALIFY NOT is_delete AND NOT lag(is_delete) OVER in_time AND cell IS DISTINCT FROM lag(cell) OVER in_time
)
SELECT
    column_name,
    count(*) AS edits,
    count(DISTINCT id) AS creatures,
    column_name SIMILAR TO 'gen|type_1|egg_steps|weight_kilograms|height_meters|hp|(sp_)?(attack|defense)|speed'
        AS feeds_metrics
FROM edited
GROUP BY column_name
