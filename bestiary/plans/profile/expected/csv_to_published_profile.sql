WITH creature AS (FROM (${_last_delivered}) WHERE gen = 1)
SELECT id, name, type_1, type_count, base_stats, egg_hatch_time, bmi, bmi_rank FROM (${_frame_profile})
