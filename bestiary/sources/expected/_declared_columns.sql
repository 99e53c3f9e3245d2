SELECT ordinal_position AS place, column_name, data_type
FROM information_schema.columns
WHERE table_name = 'raw_creatures'
