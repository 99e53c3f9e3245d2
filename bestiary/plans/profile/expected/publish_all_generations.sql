WITH creature AS (${join_three_sources} WHERE gen IS NOT NULL)
${_generation_profiles}
