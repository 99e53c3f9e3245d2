SELECT id, name, type_count, base_stats, egg_hatch_time, bmi, bmi_rank FROM (${publish_frame_profile})
