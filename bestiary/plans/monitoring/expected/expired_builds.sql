WITH RECURSIVE builds AS (
    SELECT *, CASE
        WHEN row_number() OVER (PARTITION BY asset_id ORDER BY finished_at DESC, event_id DESC) = 1 THEN 'current'
        WHEN finished_at > (SELECT max(finished_at) FROM asset_runs) - INTERVAL 24 HOURS THEN 'recent' END AS kept_as
    FROM asset_runs
    WHERE status = 'success'
),
made_from AS (
    SELECT own.event_id, last(input.event_id ORDER BY input.finished_at, input.event_id) AS input_id
    FROM builds AS own
    JOIN asset_deps USING (asset_id)
    JOIN builds AS input ON input.asset_id = upstream_id AND input.finished_at <= own.started_at
    WHERE upstream_id != own.asset_id
    GROUP BY own.event_id, upstream_id
),
staying (event_id) AS (
    SELECT event_id FROM builds WHERE kept_as IS NOT NULL
    UNION SELECT input_id FROM staying JOIN made_from USING (event_id)
)
SELECT
    event_id, asset_id, run_id, finished_at,
    coalesce(kept_as, if(event_id IN (FROM staying), 'needed', 'expired')) AS verdict
FROM builds
