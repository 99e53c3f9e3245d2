WITH compared AS (
    SELECT *, lag(row_count) OVER (PARTITION BY asset_id ORDER BY finished_at, event_id) AS previous_count
    FROM asset_runs
    WHERE status = 'success' AND row_count >= 0
)
SELECT
    event_id,
    asset_id,
    namespace_name,
    asset_name,
    owner_team,
    finished_at,
    previous_count,
    row_count,
    row_count / nullif(previous_count, 0) AS count_ratio,
    CASE WHEN row_count = 0 THEN 'emptied' WHEN row_count < previous_count THEN 'fell' ELSE 'rose' END AS jump_kind
FROM compared
LEFT JOIN asset_catalog USING (asset_id)
WHERE 4 * abs(row_count::HUGEINT - previous_count) > previous_count
