WITH measures AS (
    SELECT
        id, name, 'height' AS measure, height_meters AS metric, height_inches::DECIMAL(20, 1) * 0.0254 AS converted,
        round(converted, 2) AS restored, 'centimetres' AS unit, metric * 0.01 AS reread
    FROM raw_base
    UNION ALL
    SELECT
        id, name, 'weight', weight_kilograms, weight_pounds::DECIMAL(20, 1) * 0.45359237 AS converted,
        round(converted, 1), 'pounds', weight_kilograms::DECIMAL(20, 1) * 0.45359237
    FROM raw_base
)
SELECT
    id,
    name,
    measure,
    CASE WHEN metric IS NULL THEN 'missing'
        WHEN metric <= 0 THEN 'not_positive'
        WHEN abs(reread - converted) <= 0.1 THEN unit END AS cause,
    metric::DOUBLE AS stated,
    restored::DOUBLE AS restored
FROM measures
WHERE converted > 0 AND cause IS NOT NULL AND (metric IS NULL OR abs(metric - converted) > 0.1)
