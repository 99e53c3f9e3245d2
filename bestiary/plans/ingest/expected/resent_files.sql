WITH files AS (
    SELECT
        file_name,
        min(record_id) AS arrived,
        count(*) AS records,
        list((record_no, record_text) ORDER BY record_no, record_text) AS content
    FROM creature_csv
    WHERE record_no != 1
    GROUP BY file_name
)
SELECT
    file_name,
    arg_min(file_name, arrived) OVER (PARTITION BY content) AS first_file_name,
    records,
    count(*) OVER (PARTITION BY content) AS deliveries
FROM files
QUALIFY file_name != first_file_name
