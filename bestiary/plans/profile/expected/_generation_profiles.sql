-- The rows of `creature`, counted and given shared ranks inside each generation.
SELECT
    gen,
    id,
    name,
    type_1,
    count(*) OVER (PARTITION BY gen, type_1) AS type_count,
    ${_base_stats} AS base_stats,
    ${_hatch_time} AS egg_hatch_time,
    ${_bmi} AS bmi,
    rank() OVER (PARTITION BY gen ORDER BY ${_exact_bmi} DESC NULLS FIRST) AS bmi_rank
FROM creature
