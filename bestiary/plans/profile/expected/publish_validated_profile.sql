WITH base AS (SELECT DISTINCT * FROM raw_base),
battle AS (SELECT DISTINCT * FROM raw_battle),
repro AS (SELECT DISTINCT * FROM raw_repro),
versions AS (
    SELECT id, count(*) AS versions FROM base GROUP BY id
    UNION ALL SELECT id, count(*) FROM battle GROUP BY id
    UNION ALL SELECT id, count(*) FROM repro GROUP BY id
),
faulty AS (
    SELECT id, CASE WHEN max(versions) > 1 THEN 'conflict' WHEN count(*) < 3 THEN 'incomplete' END AS verdict
    FROM versions
    WHERE id IS NOT NULL
    GROUP BY id
    HAVING verdict IS NOT NULL
),
complete AS (
    SELECT
        *,
        CASE WHEN gen IS DISTINCT FROM 1 THEN 'other_generation'
            WHEN height_meters > 0 AND weight_kilograms > 0 THEN 'published'
            ELSE 'bad_measure' END AS verdict
    FROM (FROM base ANTI JOIN faulty USING (id))
    JOIN battle USING (id)
    JOIN repro USING (id)
)
FROM faulty
UNION ALL BY NAME
SELECT id, verdict FROM complete WHERE verdict != 'published'
UNION ALL BY NAME
SELECT
    id,
    verdict,
    count(*) OVER (PARTITION BY type_1) AS type_count,
    ${_base_stats} AS base_stats,
    ${_hatch_time} AS egg_hatch_time,
    ${_bmi} AS bmi,
    row_number() OVER (ORDER BY ${_exact_bmi} DESC, id) AS bmi_rank
FROM complete
WHERE verdict = 'published'
