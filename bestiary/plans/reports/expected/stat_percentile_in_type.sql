SELECT
    id,
    type_1,
    ${_base_stats} AS base_stats,
    count(*) OVER (PARTITION BY type_1) AS type_count,
    rank() OVER (PARTITION BY type_1 ORDER BY total DESC) AS stats_rank,
    cume_dist() OVER (PARTITION BY type_1 ORDER BY total) AS share_at_or_below
FROM (SELECT *, hp::HUGEINT + attack + defense + sp_attack + sp_defense + speed AS total FROM raw_battle)
WHERE total IS NOT NULL
