WITH split AS (${_split_records}),
declared AS (SELECT list(column_name ORDER BY place) AS known FROM (${_declared_columns})),
headers AS (
    SELECT
        file_name,
        [
            CASE lower(field) WHEN 'type 1' THEN 'type_1' WHEN 'type 2' THEN 'type_2'
                WHEN 'sp. attack' THEN 'sp_attack' WHEN 'sp. defense' THEN 'sp_defense' ELSE lower(field) END
            FOR field IN fields
        ] AS names,
        (FROM declared) AS known
    FROM split
    WHERE record_no = 1
    QUALIFY record_id = min(record_id) OVER (PARTITION BY file_name)
),
arranged AS (
    SELECT
        record_id,
        [split.fields[list_position(names, name)] FOR name IN known] AS fields,
        [
            names[place] || '=' || split.fields[place]
            FOR place IN generate_series(1, len(names))
            IF list_position(names, names[place]) = place AND NOT list_contains(known, names[place])
        ] AS extras
    FROM split
    JOIN headers USING (file_name)
    WHERE record_no != 1 AND len(split.fields) = len(names)
)
SELECT * EXCLUDE (fields, extras, fits), list_aggregate(extras, 'string_agg', ';') AS extra_fields
FROM (${_typed_fields})
WHERE fits
