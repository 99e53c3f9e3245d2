-- The rows of `creature` with the metrics of the main refresh.
SELECT
    *,
    count(*) OVER (PARTITION BY type_1) AS type_count,
    ${_base_stats} AS base_stats,
    ${_hatch_time} AS egg_hatch_time,
    ${_single_bmi} AS bmi,
    if(bmi IS NULL, NULL, row_number() OVER (ORDER BY bmi DESC NULLS LAST, creature)) AS bmi_rank
FROM creature
