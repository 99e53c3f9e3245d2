WITH creature AS (${_first_generation}),
imperial AS (SELECT id, egg_steps, weight_pounds AS weight_kilograms, height_inches AS height_meters FROM creature),
sides AS (
    SELECT id, true AS is_live, bmi, bmi_rank, egg_hatch_time FROM (${publish_sql_profile})
    UNION ALL
    SELECT
        id,
        false,
        (70300 * weight_kilograms)::DOUBLE / nullif(pow((10 * height_meters)::DOUBLE, 2), 0),
        rank() OVER (ORDER BY ${_exact_bmi} DESC NULLS FIRST),
        egg_steps // 256 + (egg_steps % 256 > 0)::BIGINT
    FROM imperial
),
cells AS (
    SELECT id, is_live, 'bmi' AS column_name, bmi AS number, 0 AS whole FROM sides
    UNION SELECT id, is_live, 'bmi_rank', bmi_rank, bmi_rank FROM sides
    UNION SELECT id, is_live, 'egg_hatch_time', egg_hatch_time, egg_hatch_time FROM sides
)
SELECT id, column_name, max(number) FILTER (is_live) AS live_value, max(number) FILTER (NOT is_live) AS trial_value
FROM cells
GROUP BY id, column_name
HAVING count(*) != 2 * count(DISTINCT (number, whole))
