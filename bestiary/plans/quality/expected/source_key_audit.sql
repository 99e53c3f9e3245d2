WITH counted AS (
    SELECT id, count(*) AS base, count(DISTINCT raw_base) AS versions FROM raw_base GROUP BY id
    UNION ALL BY NAME
    SELECT id, count(*) AS battle, count(DISTINCT raw_battle) AS versions FROM raw_battle GROUP BY id
    UNION ALL BY NAME
    SELECT id, count(*) AS repro, count(DISTINCT raw_repro) AS versions FROM raw_repro GROUP BY id
)
SELECT
    id,
    coalesce(max(base), 0) AS base_rows,
    coalesce(max(battle), 0) AS battle_rows,
    coalesce(max(repro), 0) AS repro_rows,
    if(id IS NULL, 0, base_rows * battle_rows * repro_rows) AS joined_rows,
    CASE WHEN id IS NULL THEN 'null_id'
        WHEN count(*) < 3 THEN 'missing'
        WHEN max(versions) > 1 THEN 'conflict'
        ELSE 'copies' END AS problem
FROM counted
GROUP BY id
HAVING joined_rows != 1
