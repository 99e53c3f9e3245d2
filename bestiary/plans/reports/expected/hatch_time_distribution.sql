WITH tally AS (
    SELECT gen, ${_hatch_time} AS egg_hatch_time, count(*) AS creatures, avg(capturing_rate) AS mean_capturing_rate
    FROM raw_base
    JOIN raw_repro USING (id)
    GROUP BY ALL
)
SELECT
    *,
    sum(creatures) OVER (PARTITION BY gen ORDER BY egg_hatch_time NULLS LAST) / sum(creatures) OVER (PARTITION BY gen)
        AS running_share
FROM tally
