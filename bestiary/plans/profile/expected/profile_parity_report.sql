WITH ranked AS (
    SELECT *, rank() OVER (ORDER BY ${_exact_bmi} DESC NULLS FIRST) AS sql_rank FROM (${_first_generation})
)
SELECT
    id,
    ${_single_bmi} AS frame_bmi,
    ${_bmi} AS sql_bmi,
    if(frame_bmi IS NULL, NULL, row_number() OVER (ORDER BY frame_bmi DESC NULLS LAST, id, sql_rank)) AS frame_rank,
    sql_rank,
    frame_rank - sql_rank AS rank_gap,
    CASE WHEN weight_kilograms IS NULL OR height_meters IS NULL THEN 'null_input'
        WHEN height_meters = 0 THEN 'zero_height'
        WHEN count(*) OVER (PARTITION BY sql_rank) > 1 THEN 'tie'
        ELSE 'plain' END AS row_case
FROM ranked
