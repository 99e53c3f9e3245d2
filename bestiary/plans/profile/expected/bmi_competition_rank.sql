SELECT id, ${_bmi} AS bmi, rank() OVER (ORDER BY ${_exact_bmi} DESC NULLS FIRST) AS bmi_rank
FROM raw_base
