-- Each record with its unquoted fields, empty ones as null. A record with broken quoting has no list.
SELECT
    *,
    CASE WHEN regexp_full_match(record_text, '("([^"]|"")*"|[^",]*)(,("([^"]|"")*"|[^",]*))*') THEN [
        nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
        FOR field IN regexp_extract_all(record_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
    ] END AS fields
FROM creature_csv
