SELECT
    gen,
    type_1,
    id,
    max(${_bmi}) AS bmi,
    rank() OVER (PARTITION BY gen, type_1 ORDER BY max(${_exact_bmi}) DESC) AS bmi_rank,
    count(*) OVER (PARTITION BY gen, type_1) AS group_size
FROM raw_base
JOIN raw_battle USING (id)
WHERE gen IS NOT NULL AND type_1 IS NOT NULL AND height_meters > 0 AND weight_kilograms > 0
GROUP BY gen, type_1, id
QUALIFY bmi_rank <= 10
