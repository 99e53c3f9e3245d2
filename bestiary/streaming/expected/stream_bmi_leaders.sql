SELECT row_number() OVER (ORDER BY max(${_exact_bmi}) DESC, id) AS bmi_rank, id, max(${_bmi}) AS bmi
FROM (${upsert_creature_changes})
WHERE id IS NOT NULL AND gen = 1 AND height_meters > 0 AND weight_kilograms > 0
GROUP BY id
QUALIFY bmi_rank <= 100
