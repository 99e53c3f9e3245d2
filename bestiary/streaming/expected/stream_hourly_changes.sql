SELECT
    hour_start,
    count(*) AS changes,
    count(*) FILTER (is_delete) AS deletes,
    count(*) FILTER (NOT is_delete AND gen = 1) AS first_gen_upserts,
    count(*) FILTER (received_at >= hour_start + INTERVAL 1 HOUR) AS late_changes,
    max(received_at) AS last_received_at
FROM (SELECT DISTINCT ON (change_id) *, date_trunc('hour', changed_at) AS hour_start FROM creature_changes)
GROUP BY hour_start
