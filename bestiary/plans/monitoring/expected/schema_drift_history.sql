WITH builds AS (
    SELECT
        asset_id,
        finished_at,
        event_id,
        list_sort(list_distinct([entry FOR entry IN column_schema IF entry.column_name IS NOT NULL])) AS pairs
    FROM asset_runs
    WHERE status = 'success' AND column_schema IS NOT NULL
),
compared AS (
    SELECT *, pairs IS DISTINCT FROM lag(pairs) OVER (PARTITION BY asset_id ORDER BY finished_at, event_id) AS is_new
    FROM builds
),
numbered AS (
    SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY asset_id ORDER BY finished_at, event_id) AS version_no
    FROM compared
),
versions AS (
    SELECT
        asset_id,
        version_no,
        min(finished_at) AS first_seen,
        max(finished_at) AS last_seen,
        count(*) AS builds,
        pairs,
        lag(pairs) OVER (PARTITION BY asset_id ORDER BY version_no) AS earlier
    FROM numbered
    GROUP BY asset_id, version_no, pairs
)
SELECT
    * EXCLUDE (pairs, earlier),
    len(pairs) AS column_count,
    if(version_no = 1, NULL, list_unique(pairs || earlier) - len(earlier))::BIGINT AS pairs_added,
    if(version_no = 1, NULL, list_unique(pairs || earlier) - len(pairs))::BIGINT AS pairs_removed
FROM versions
