SELECT
    id,
    ${_single_bmi} AS bmi,
    if(bmi IS NULL, NULL, row_number() OVER (ORDER BY bmi DESC NULLS LAST, id NULLS LAST)) AS bmi_rank
FROM raw_base
