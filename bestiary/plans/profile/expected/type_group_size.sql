SELECT id, type_1, count(*) OVER (PARTITION BY type_1) AS type_count FROM raw_battle
