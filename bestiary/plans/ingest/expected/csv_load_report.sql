WITH expected AS (
    SELECT string_agg(replace(replace(column_name, 'type_', 'type '), 'sp_', 'sp. '), ',' ORDER BY place)
    FROM (${_declared_columns})
),
judged AS (SELECT record_id, outcome FROM (${_judged_records}))
SELECT
    file_name,
    coalesce(
        bool_and(lower(record_text) = (FROM expected) AND record_text SIMILAR TO '[ -~]*') FILTER (record_no = 1), false
    ) AS header_ok,
    count(outcome) AS records,
    count(*) FILTER (outcome = 'loaded') AS accepted,
    count(*) FILTER (outcome = 'bad_quoting') AS bad_quoting,
    count(*) FILTER (outcome = 'bad_field_count') AS bad_field_count,
    count(*) FILTER (outcome = 'bad_value') AS bad_value
FROM creature_csv
LEFT JOIN judged USING (record_id)
GROUP BY file_name
