SELECT * FROM raw_base JOIN raw_battle USING (id) JOIN raw_repro USING (id)
