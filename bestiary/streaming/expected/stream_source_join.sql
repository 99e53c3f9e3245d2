SELECT id, name, type_1, ${_base_stats} AS base_stats, ${_hatch_time} AS egg_hatch_time, ${_bmi} AS bmi
FROM (${_first_generation})
