SELECT id, name, measure, stated::DOUBLE AS stated, converted::VARCHAR::DOUBLE AS converted
FROM (
    SELECT id, name, 'height' AS measure, height_meters AS stated, height_inches::DECIMAL(20, 1) * 0.0254 AS converted
    FROM raw_base
    UNION ALL
    SELECT id, name, 'weight', weight_kilograms, weight_pounds::DECIMAL(20, 1) * 0.45359237
    FROM raw_base
) AS tests
WHERE abs(tests.stated - tests.converted) > 0.1
