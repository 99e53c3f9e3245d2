WITH dated AS (
    SELECT *, timezone('Europe/Amsterdam', timezone('UTC', received_at))::DATE AS received_on FROM creature_changes
),
days AS (SELECT DISTINCT received_on AS refresh_day FROM dated),
deciding AS (
    SELECT refresh_day, id, is_delete, gen, type_1
    FROM days
    JOIN dated ON received_on <= refresh_day AND id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY refresh_day, id ORDER BY changed_at DESC, change_id DESC) = 1
),
released AS (SELECT unnest((SELECT list(refresh_day) FROM days)) AS refresh_day, id, gen, type_1 FROM raw_creatures)
SELECT refresh_day, type_1, count(*) AS type_count
FROM (FROM released ANTI JOIN deciding USING (refresh_day, id) UNION ALL BY NAME FROM deciding WHERE NOT is_delete)
WHERE gen = 1
GROUP BY ALL
