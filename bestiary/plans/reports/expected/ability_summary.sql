WITH listed AS (
    SELECT
        id,
        hp::HUGEINT + attack + defense + sp_attack + sp_defense + speed AS base_stats,
        list_distinct([nullif(lower(trim(piece, ' []''"')), '') FOR piece IN string_split(abilities, ',')]) AS items
    FROM raw_battle
),
held AS (SELECT *, unnest(items) AS ability FROM listed),
partners AS (
    SELECT ability, partner AS top_partner
    FROM (SELECT ability, unnest(items) AS partner FROM held)
    WHERE partner != ability
    GROUP BY ability, partner
    QUALIFY row_number() OVER (PARTITION BY ability ORDER BY count(*) DESC, partner) = 1
)
SELECT
    ability,
    count(*) AS holders,
    count(DISTINCT id) AS holder_ids,
    count(*) FILTER (len(items) = 1) AS sole_holders,
    avg(base_stats) AS mean_base_stats,
    top_partner
FROM held
LEFT JOIN partners USING (ability)
GROUP BY ALL
