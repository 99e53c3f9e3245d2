-- Each record but the headers, read by position, with its outcome.
WITH arranged AS (FROM (${_split_records}) WHERE record_no != 1)
SELECT
    *,
    CASE WHEN fields IS NULL THEN 'bad_quoting'
        WHEN len(fields) != 42 THEN 'bad_field_count'
        WHEN NOT fits THEN 'bad_value'
        ELSE 'loaded' END AS outcome
FROM (${_typed_fields})
