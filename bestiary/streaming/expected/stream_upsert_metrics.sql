SELECT
    id,
    change_id,
    changed_at,
    name,
    gen,
    type_1,
    ${_base_stats} AS base_stats,
    ${_hatch_time} AS egg_hatch_time,
    ${_bmi} AS bmi
FROM (${_deciding_changes})
WHERE NOT is_delete
