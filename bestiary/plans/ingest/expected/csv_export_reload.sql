SELECT * FROM raw_creatures
