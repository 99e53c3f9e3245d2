SELECT
    * EXCLUDE (steel_weakness),
    ${_bmi} AS bmi,
    rank() OVER (ORDER BY ${_exact_bmi} DESC NULLS FIRST) AS bmi_rank,
    ${_hatch_time} AS egg_hatch_time,
    ${_base_stats} AS base_stats
FROM (${_first_generation})
