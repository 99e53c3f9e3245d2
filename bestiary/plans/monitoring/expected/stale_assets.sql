WITH built AS (
    FROM asset_runs
    WHERE status = 'success'
    QUALIFY row_number() OVER (PARTITION BY asset_id ORDER BY finished_at DESC, event_id DESC) = 1
),
last_attempts AS (
    FROM asset_runs
    QUALIFY row_number() OVER (PARTITION BY asset_id ORDER BY finished_at DESC, event_id DESC) = 1
)
SELECT
    own.asset_id,
    own.started_at,
    count(DISTINCT upstream_id) AS newer_inputs,
    last(upstream_id ORDER BY input.finished_at, upstream_id) AS newest_input_id,
    date_sub('second', own.started_at, max(input.finished_at)) AS seconds_behind
FROM asset_deps
JOIN last_attempts AS own USING (asset_id)
JOIN built AS input ON input.asset_id = upstream_id
WHERE own.status = 'success' AND upstream_id != own.asset_id AND input.finished_at > own.started_at
GROUP BY own.asset_id, own.started_at
