WITH sides AS (
    SELECT asset_id, event_id, unnest(['old', 'new']) AS side, unnest([old_schema, new_schema]) AS entries
    FROM (${_last_two_builds})
    WHERE previous_event_id IS NOT NULL
),
listed AS (
    SELECT asset_id, event_id, side, entry.column_name, entry.dtype
    FROM (SELECT *, unnest(entries) AS entry, generate_subscripts(entries, 1) AS place FROM sides)
    WHERE entry.column_name IS NOT NULL
    QUALIFY place = min(place) OVER (PARTITION BY asset_id, side, entry.column_name)
)
SELECT
    asset_id,
    column_name,
    CASE WHEN older.side IS NULL THEN 'added'
        WHEN newer.side IS NULL THEN 'removed'
        WHEN older.dtype IS DISTINCT FROM newer.dtype THEN 'retyped' END AS change_kind,
    older.dtype AS old_dtype,
    newer.dtype AS new_dtype,
    event_id
FROM (FROM listed WHERE side = 'old') AS older
FULL JOIN (FROM listed WHERE side = 'new') AS newer USING (asset_id, event_id, column_name)
WHERE change_kind IS NOT NULL
