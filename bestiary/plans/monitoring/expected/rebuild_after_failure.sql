WITH RECURSIVE failed AS (
    SELECT asset_id FROM asset_runs GROUP BY asset_id HAVING last(status ORDER BY finished_at, event_id) != 'success'
),
affected AS (
    FROM failed
    UNION
    SELECT deps.asset_id FROM affected JOIN asset_deps AS deps ON upstream_id = affected.asset_id
),
reads AS (FROM asset_deps WHERE upstream_id IN (FROM affected)),
built(asset_id, wave) USING KEY (asset_id) AS (
    SELECT asset_id, 1::BIGINT FROM affected ANTI JOIN reads USING (asset_id)
    UNION ALL
    SELECT reads.asset_id, max(done.wave) + 1
    FROM reads
    LEFT JOIN recurring.built AS done ON done.asset_id = upstream_id
    LEFT JOIN built AS just_done ON just_done.asset_id = upstream_id
    GROUP BY reads.asset_id
    HAVING count(done.wave) = count(*) AND count(just_done.wave) > 0
)
SELECT asset_id, asset_id IN (FROM failed) AS has_failed, wave FROM affected LEFT JOIN built USING (asset_id)
