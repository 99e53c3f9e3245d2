${join_three_sources} WHERE gen = 1
