WITH measured AS (
    SELECT
        id,
        type_1,
        ((weight_kilograms * 10)::HUGEINT * 200000 + ${_square_centimetres}) // (2 * ${_square_centimetres})
            AS hundredths,
        (hundredths::DECIMAL(20, 0) * 0.01)::DECIMAL(18, 2) AS bmi,
        row_number() OVER (PARTITION BY type_1 ORDER BY hundredths) AS place,
        count(*) OVER (PARTITION BY type_1) AS size
    FROM raw_creatures
    WHERE height_meters > 0 AND weight_kilograms > 0
)
SELECT
    id,
    type_1,
    bmi,
    max(bmi) FILTER (place = ceil(size / 4)) OVER (PARTITION BY type_1) AS lower_quartile,
    max(bmi) FILTER (place = ceil(3 * size / 4)) OVER (PARTITION BY type_1) AS upper_quartile,
    CASE WHEN bmi > upper_quartile + 1.5 * (upper_quartile - lower_quartile) THEN 'high'
        WHEN bmi < lower_quartile - 1.5 * (upper_quartile - lower_quartile) THEN 'low' END AS side
FROM measured
QUALIFY side IS NOT NULL
