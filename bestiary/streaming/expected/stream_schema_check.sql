SELECT
    asset_id,
    event_id,
    previous_event_id,
    count(*) FILTER (change_kind = 'added') AS added,
    count(*) FILTER (change_kind = 'removed') AS removed,
    count(*) FILTER (change_kind = 'retyped') AS retyped,
    count(change_kind) = 0 AS passed
FROM (${_last_two_builds})
LEFT JOIN (${schema_change_check}) USING (asset_id, event_id)
GROUP BY ALL
