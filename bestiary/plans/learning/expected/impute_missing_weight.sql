WITH fits AS (
    SELECT
        type_1,
        if(grouping(type_1) = 1, 'overall', 'type') AS fit,
        regr_intercept(ln(weight_kilograms), ln(height_meters)) AS intercept,
        regr_slope(ln(weight_kilograms), ln(height_meters)) AS slope
    FROM raw_creatures
    WHERE height_meters > 0 AND weight_kilograms > 0
    GROUP BY ROLLUP (type_1)
    HAVING count(DISTINCT height_meters) > 1 AND (fit = 'overall' OR count(*) >= 30)
)
SELECT
    id,
    creature.type_1,
    height_meters,
    coalesce(own.fit, overall.fit, 'none') AS fit_used,
    exp(coalesce(own.intercept, overall.intercept) + coalesce(own.slope, overall.slope) * ln(height_meters))
        AS estimated_kilograms,
    estimated_kilograms / height_meters::DOUBLE ** 2 AS estimated_bmi
FROM raw_creatures AS creature
LEFT JOIN fits AS own ON own.type_1 = creature.type_1
LEFT JOIN fits AS overall ON overall.fit = 'overall'
WHERE height_meters > 0 AND coalesce(weight_kilograms, 0) <= 0
