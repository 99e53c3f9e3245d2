WITH creature AS (FROM (${upsert_creature_changes}) WHERE gen = 1)
SELECT * EXCLUDE (gen) FROM (${_generation_profiles})
