WITH instants AS (
    SELECT
        *,
        if(is_delete, NULL, row(*COLUMNS(* EXCLUDE (change_id, changed_at, received_at, is_delete)))) AS state
    FROM creature_changes
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, changed_at ORDER BY change_id DESC) = 1
),
turns AS (
    FROM instants QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY id ORDER BY changed_at)
),
periods AS (SELECT *, lead(changed_at) OVER (PARTITION BY id ORDER BY changed_at) AS valid_to FROM turns)
SELECT
    id,
    row_number() OVER (PARTITION BY id ORDER BY changed_at) AS version_no,
    change_id,
    changed_at AS valid_from,
    valid_to,
    name,
    type_1,
    weight_kilograms,
    ${_base_stats} AS base_stats
FROM periods
WHERE NOT is_delete
