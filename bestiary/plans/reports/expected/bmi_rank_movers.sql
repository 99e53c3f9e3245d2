WITH ranked AS (
    SELECT
        side,
        id,
        max(${_bmi}) AS bmi,
        max(${_exact_bmi}) AS exact_bmi,
        rank() OVER (PARTITION BY side ORDER BY exact_bmi DESC) AS place
    FROM (SELECT 'old' AS side, * FROM raw_base UNION ALL BY NAME SELECT 'new' AS side, * FROM raw_creatures)
    WHERE id IS NOT NULL AND gen = 1 AND height_meters > 0 AND weight_kilograms > 0
    GROUP BY side, id
)
SELECT
    id,
    older.bmi AS old_bmi,
    newer.bmi AS new_bmi,
    older.place AS old_rank,
    newer.place AS new_rank,
    old_rank - new_rank AS places_gained,
    CASE WHEN old_rank IS NULL THEN 'entered'
        WHEN new_rank IS NULL THEN 'left'
        WHEN older.exact_bmi != newer.exact_bmi THEN 'remeasured'
        WHEN old_rank != new_rank THEN 'displaced'
        ELSE 'same' END AS movement
FROM (FROM ranked WHERE side = 'old') AS older
FULL JOIN (FROM ranked WHERE side = 'new') AS newer USING (id)
