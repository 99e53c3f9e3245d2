WITH delivered AS (${_last_delivered})
SELECT *, 'kept' AS origin FROM raw_creatures ANTI JOIN delivered USING (id)
UNION ALL
SELECT *, 'updated' FROM delivered SEMI JOIN raw_creatures USING (id)
UNION ALL
SELECT *, 'inserted' FROM delivered ANTI JOIN raw_creatures USING (id)
