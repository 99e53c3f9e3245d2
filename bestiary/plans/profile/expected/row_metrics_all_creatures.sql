SELECT
    id,
    ${_base_stats} AS base_stats,
    ${_hatch_time} AS egg_hatch_time,
    ${_bmi} AS bmi,
    ${_single_bmi} AS bmi_single
FROM raw_creatures
