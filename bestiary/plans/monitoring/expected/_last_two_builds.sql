SELECT
    asset_id,
    event_id,
    column_schema AS new_schema,
    lead(event_id) OVER newest_first AS previous_event_id,
    lead(column_schema) OVER newest_first AS old_schema
FROM asset_runs
WHERE status = 'success' AND column_schema IS NOT NULL
WINDOW newest_first AS (PARTITION BY asset_id ORDER BY finished_at DESC, event_id DESC)
QUALIFY row_number() OVER newest_first = 1
