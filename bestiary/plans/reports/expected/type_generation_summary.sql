SELECT
    ['gen_type', 'gen', 'type', 'all'][grouping(gen, type_1) + 1] AS grouping_level,
    gen,
    type_1,
    count(*) AS creatures,
    count(*) FILTER (is_legendary) AS legendaries,
    avg(hp::HUGEINT + attack + defense + sp_attack + sp_defense + speed) AS mean_base_stats,
    avg(${_bmi}) FILTER (height_meters > 0 AND weight_kilograms > 0) AS mean_bmi,
    max(${_hatch_time}) AS max_hatch_time
FROM (${join_three_sources})
GROUP BY CUBE (gen, type_1)
HAVING creatures > 0
