SELECT
    id,
    ${_hatch_time} AS egg_hatch_time,
    if(egg_steps IS NULL, NULL, row_number() OVER (ORDER BY egg_hatch_time DESC NULLS LAST, id NULLS LAST))
        AS ordinal_rank,
    rank() OVER (ORDER BY egg_hatch_time DESC NULLS FIRST) AS shared_rank
FROM raw_repro
