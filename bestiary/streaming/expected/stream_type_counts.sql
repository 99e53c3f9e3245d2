SELECT gen, type_1, count(*) AS type_count, count(*) FILTER (is_legendary) AS legendaries
FROM (${upsert_creature_changes})
GROUP BY ALL
