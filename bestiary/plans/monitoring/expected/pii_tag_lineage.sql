WITH RECURSIVE reached(asset_id, hops, source_asset_id) USING KEY (asset_id) AS (
    SELECT asset_id, 0::BIGINT, asset_id FROM asset_catalog WHERE lower(pii_tag) = 'true'
    UNION ALL
    SELECT deps.asset_id, min(hops) + 1, min(source_asset_id)
    FROM reached
    JOIN asset_deps AS deps ON upstream_id = reached.asset_id
    WHERE deps.asset_id NOT IN (SELECT asset_id FROM recurring.reached)
    GROUP BY deps.asset_id
)
SELECT asset_id, namespace_name, asset_name, owner_team, hops, source_asset_id
FROM asset_catalog
JOIN reached USING (asset_id)
WHERE hops > 0
