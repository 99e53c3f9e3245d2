WITH deciding AS (${_deciding_changes})
SELECT *, NULL::BIGINT AS change_id FROM raw_creatures ANTI JOIN deciding USING (id)
UNION ALL BY NAME
SELECT * EXCLUDE (changed_at, received_at, is_delete) FROM deciding WHERE NOT is_delete
