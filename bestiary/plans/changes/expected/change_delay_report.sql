WITH delays AS (
    SELECT DISTINCT change_id, changed_at::DATE AS change_day, received_at - changed_at AS delay FROM creature_changes
)
SELECT
    change_day,
    CASE WHEN delay < INTERVAL 0 SECONDS THEN 'early'
        WHEN delay < INTERVAL 1 MINUTE THEN 'minute'
        WHEN delay < INTERVAL 1 HOUR THEN 'hour'
        WHEN delay < INTERVAL 1 DAY THEN 'day'
        WHEN delay < INTERVAL 7 DAYS THEN 'week'
        ELSE 'later' END AS arrived_within,
    count(*) AS changes,
    sum(changes) OVER (PARTITION BY change_day ORDER BY min(delay)) / sum(changes) OVER (PARTITION BY change_day)
        AS running_share
FROM delays
GROUP BY change_day, arrived_within
