WITH cut AS (UNPIVOT raw_battle ON COLUMNS('_weakness') INTO NAME column_name VALUE factor),
wide AS (UNPIVOT raw_creatures ON COLUMNS('_weakness') INTO NAME source VALUE factor),
agreement AS (
    SELECT column_name, source, count(*) AS matches
    FROM cut
    JOIN wide USING (id, factor)
    WHERE NOT isnan(factor)
    GROUP BY ALL
    UNION ALL
    SELECT column_name, column_name, 0
    FROM information_schema.columns
    WHERE table_name = 'raw_battle' AND column_name LIKE '%weakness'
)
SELECT
    column_name,
    (SELECT count(*) FROM raw_battle JOIN raw_creatures USING (id)) AS pairs,
    max(matches) FILTER (source = column_name) AS own_matches,
    first(source ORDER BY matches DESC, source != column_name, source) AS best_source,
    max(matches) AS best_matches,
    best_source != column_name AS mislabelled
FROM agreement
GROUP BY column_name
