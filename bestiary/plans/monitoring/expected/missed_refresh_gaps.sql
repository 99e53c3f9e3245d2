WITH attempts AS (
    SELECT asset_id, date_trunc('hour', started_at) AS hour, status
    FROM asset_runs
    JOIN asset_catalog USING (asset_id)
    WHERE domain_tag = 'catalogue'
),
due AS (
    SELECT asset_id, unnest(generate_series(min(hour), max(hour), INTERVAL 1 HOUR)) AS hour
    FROM attempts
    GROUP BY asset_id
),
missed AS (
    SELECT
        asset_id,
        hour,
        count(status) AS attempts,
        hour - to_hours(row_number() OVER (PARTITION BY asset_id ORDER BY hour)) AS stretch
    FROM due
    LEFT JOIN attempts USING (asset_id, hour)
    GROUP BY asset_id, hour
    HAVING count(*) FILTER (status = 'success') = 0
)
SELECT
    asset_id,
    min(hour) AS gap_start,
    max(hour) + INTERVAL 1 HOUR AS gap_end,
    count(*) AS missed_hours,
    sum(attempts)::BIGINT AS failed_attempts
FROM missed
GROUP BY asset_id, stretch
