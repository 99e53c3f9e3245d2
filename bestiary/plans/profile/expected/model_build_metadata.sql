WITH declared AS (
    SELECT
        table_name[5:] AS model_name,
        list((column_name, replace(lower(data_type), 'varchar', 'string')) ORDER BY ordinal_position) AS fields
    FROM information_schema.columns
    WHERE table_name IN ('raw_base', 'raw_battle', 'raw_repro') AND column_name != 'steel_weakness'
    GROUP BY table_name
),
parts AS (
    SELECT
        [('id', 'bigint')] AS id,
        id || flatten(list(fields[2:] ORDER BY model_name)) AS joined,
        [('bmi', 'double')] AS bmi,
        [('bmi_rank', 'bigint')] AS bmi_rank,
        [('egg_hatch_time', 'bigint')] AS hatch,
        [('base_stats', 'bigint')] AS stats
    FROM declared
),
models AS (
    FROM declared
    UNION ALL SELECT unnest(['joined', 'renamed', 'filtered']), joined FROM parts
    UNION ALL SELECT 'bmi', id || bmi FROM parts
    UNION ALL SELECT 'bmi_rank', id || bmi || bmi_rank FROM parts
    UNION ALL SELECT 'hatch', id || hatch FROM parts
    UNION ALL SELECT 'stats', id || stats FROM parts
    UNION ALL SELECT 'profile', joined || bmi || bmi_rank || hatch || stats FROM parts
)
SELECT
    model_name,
    generate_subscripts(fields, 1)::INTEGER AS ordinal,
    unnest(fields)[1] AS column_name,
    unnest(fields)[2] AS data_type,
    if(model_name = 'profile', 'table', 'view') AS materialized,
    CASE WHEN model_name = 'base' THEN (SELECT count(*) FROM raw_base)
        WHEN model_name = 'battle' THEN (SELECT count(*) FROM raw_battle)
        WHEN model_name = 'repro' THEN (SELECT count(*) FROM raw_repro)
        WHEN model_name IN ('joined', 'renamed') THEN (SELECT count(*) FROM (${join_three_sources}))
        ELSE (SELECT count(*) FROM (${_first_generation})) END AS row_count
FROM models
