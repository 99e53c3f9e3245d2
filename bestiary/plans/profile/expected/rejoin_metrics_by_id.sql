WITH profile AS (${publish_sql_profile})
SELECT id, own.name, ranks.bmi_rank, hatch.egg_hatch_time, stats.base_stats, count(*) AS copies
FROM profile AS own
JOIN profile AS ranks USING (id)
JOIN profile AS hatch USING (id)
JOIN profile AS stats USING (id)
GROUP BY ALL
