WITH release AS (
    SELECT type_1, type_2, steel_weakness AS steel, list_value(*COLUMNS('[^l]_weakness|normal_weakness')) AS others
    FROM raw_creatures
    WHERE type_1 IS NOT NULL AND NOT isnan(steel_weakness)
),
by_types AS (
    SELECT type_1, type_2, steel
    FROM release
    GROUP BY type_1, type_2, steel
    QUALIFY row_number() OVER (PARTITION BY type_1, type_2 ORDER BY count(*) DESC, steel) = 1
),
by_weaknesses AS (
    SELECT others, steel
    FROM release
    GROUP BY others, steel
    QUALIFY row_number() OVER (PARTITION BY others ORDER BY count(*) DESC, steel) = 1
),
cut AS (SELECT *, list_value(*COLUMNS('_weakness')) AS others FROM raw_battle)
SELECT
    id,
    cut.type_1,
    cut.type_2,
    cut.steel_weakness AS dark_weakness,
    coalesce(by_types.steel, by_weaknesses.steel) AS steel_weakness
FROM cut
LEFT JOIN by_types ON cut.type_1 = by_types.type_1 AND cut.type_2 IS NOT DISTINCT FROM by_types.type_2
LEFT JOIN by_weaknesses USING (others)
