SELECT * EXCLUDE (record_id)
FROM (${load_dataset_csv})
WHERE id IS NOT NULL
QUALIFY record_id = max(record_id) OVER (PARTITION BY id)
