WITH latest AS (
    SELECT asset_id, [entry FOR entry IN column_schema IF entry.column_name IS NOT NULL] AS entries
    FROM asset_runs
    WHERE status = 'success' AND len(entries) > 0
    QUALIFY row_number() OVER (PARTITION BY asset_id ORDER BY finished_at DESC, event_id DESC) = 1
),
typed AS (
    SELECT
        *,
        CASE WHEN entry.dtype SIMILAR TO 'U?Int(32|64)' THEN 'INTEGER'
            WHEN entry.dtype SIMILAR TO 'Float(32|64)' THEN 'FLOAT'
            WHEN entry.dtype SIMILAR TO 'Utf8|String' THEN 'VARCHAR'
            WHEN entry.dtype SIMILAR TO 'Boolean|Date|Time|Decimal(\([0-9]+,[0-9]+\))?' THEN upper(entry.dtype)
            WHEN entry.dtype SIMILAR TO '(?s)Datetime(\(.*)?' THEN 'TIMESTAMP'
            WHEN entry.dtype SIMILAR TO '(?s)Duration(\(.*)?' THEN 'INTERVAL'
            WHEN entry.dtype SIMILAR TO '(?s)List(\(.*)?' THEN 'ARRAY'
            ELSE 'VARIANT' END AS sql_type
    FROM (SELECT asset_id, unnest(entries) AS entry, generate_subscripts(entries, 1) AS place FROM latest)
)
SELECT
    asset_id,
    'CREATE OR REPLACE TABLE ' || asset_name || ' ('
        || string_agg('"' || replace(entry.column_name, '"', '""') || '" ' || sql_type, ',' ORDER BY place)
        || ');' AS statement,
    count(*) FILTER (sql_type = 'VARIANT') AS variant_columns
FROM typed
JOIN asset_catalog USING (asset_id)
GROUP BY asset_id, asset_name
