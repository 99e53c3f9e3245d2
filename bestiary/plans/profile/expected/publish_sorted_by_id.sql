SELECT row_number() OVER (ORDER BY id NULLS LAST, bmi_rank) AS row_position, *
FROM (${bmi_competition_rank} WHERE gen = 1)
