WITH cells AS (
    SELECT record_id, generate_subscripts(fields, 1) AS place, unnest(fields) AS field
    FROM (${_split_records})
    WHERE record_no != 1 AND len(fields) = 42
)
SELECT
    place::INTEGER AS field_position,
    count(record_id) - count(field) AS empty_fields,
    count(field) AS filled_fields,
    count(*) FILTER (field SIMILAR TO '-?[0-9]+') AS integer_fields,
    count(*) FILTER (field SIMILAR TO '-?[0-9]+(\.[0-9]+)?') AS number_fields,
    count(*) FILTER (lower(field) IN ('true', 'false', '1', '0')) AS boolean_fields,
    coalesce(max(len(split_part(field, '.', 2))) FILTER (field SIMILAR TO '-?[0-9]+\.[0-9]+'), 0)::INTEGER AS max_scale,
    CASE WHEN filled_fields = 0 THEN 'string'
        WHEN boolean_fields >= 0.95 * filled_fields THEN 'boolean'
        WHEN integer_fields >= 0.95 * filled_fields THEN 'integer'
        WHEN number_fields >= 0.95 * filled_fields THEN 'number'
        ELSE 'string' END AS inferred_type
FROM generate_series(1, 42) AS places(place)
LEFT JOIN cells USING (place)
GROUP BY place
