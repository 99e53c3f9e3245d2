WITH judged AS (${_judged_records})
SELECT record_id, file_name, outcome, id, name, gen, type_1, height_meters, weight_kilograms
FROM judged
WHERE outcome = 'loaded'
UNION ALL BY NAME
SELECT record_id, file_name, outcome FROM judged WHERE outcome != 'loaded'
