SELECT
    run_id,
    min(started_at) AS started_at,
    date_sub('second', min(started_at), max(finished_at)) AS seconds,
    count(DISTINCT asset_id) FILTER (status = 'success') AS assets_built,
    count(DISTINCT asset_id) - assets_built AS assets_failed,
    count(*) - count(DISTINCT asset_id) AS retries,
    CASE WHEN assets_failed > 0 THEN 'failed' WHEN bool_and(status = 'success') THEN 'clean' ELSE 'recovered' END
        AS outcome,
    first(asset_id ORDER BY finished_at, event_id) FILTER (status != 'success') AS first_failed_asset_id,
    first(string_split(error_text, chr(10))[1] ORDER BY finished_at, event_id) FILTER (status != 'success')
        AS first_error
FROM asset_runs
GROUP BY run_id
