-- The rows of `arranged`, whose fields are in declared order, with typed values and whether all fit.
SELECT
    arranged.*,
    NOT EXISTS (
        FROM (${_declared_columns})
        WHERE NOT CASE data_type
            WHEN 'VARCHAR' THEN true
            WHEN 'BOOLEAN' THEN lower(fields[place]) IN ('true', 'false', '1', '0')
            WHEN 'BIGINT' THEN fields[place] SIMILAR TO '-?[0-9]+' AND try_cast(fields[place] AS BIGINT) IS NOT NULL
            ELSE fields[place] SIMILAR TO '-?[0-9]+(\.[0-9]+)?' AND CASE data_type
                WHEN 'DOUBLE' THEN coalesce(isfinite(try_cast(fields[place] AS DOUBLE)), false)
                WHEN 'DECIMAL(10,1)' THEN try_cast(fields[place] AS DECIMAL(20, 1)) BETWEEN -999999999.9 AND 999999999.9
                WHEN 'DECIMAL(10,2)' THEN try_cast(fields[place] AS DECIMAL(20, 2)) BETWEEN -99999999.99 AND 99999999.99
            END IS TRUE
        END AND fields[place] IS NOT NULL
    ) AS fits,
    try_cast(fields[1] AS BIGINT) AS id,
    fields[2] AS name,
    try_cast(fields[3] AS DECIMAL(10, 1)) AS height_inches,
    try_cast(fields[4] AS DECIMAL(10, 2)) AS height_meters,
    try_cast(fields[5] AS DECIMAL(10, 1)) AS weight_pounds,
    try_cast(fields[6] AS DECIMAL(10, 1)) AS weight_kilograms,
    fields[7] AS classification_info,
    fields[8] AS forms,
    try_cast(fields[9] AS BIGINT) AS gen,
    try_cast(fields[10] AS BOOLEAN) AS is_legendary,
    try_cast(fields[11] AS BOOLEAN) AS is_mythical,
    fields[12] AS type_1,
    fields[13] AS type_2,
    fields[14] AS abilities,
    try_cast(fields[15] AS BIGINT) AS hp,
    try_cast(fields[16] AS BIGINT) AS attack,
    try_cast(fields[17] AS BIGINT) AS defense,
    try_cast(fields[18] AS BIGINT) AS sp_attack,
    try_cast(fields[19] AS BIGINT) AS sp_defense,
    try_cast(fields[20] AS BIGINT) AS speed,
    try_cast(fields[21] AS DOUBLE) AS normal_weakness,
    try_cast(fields[22] AS DOUBLE) AS fire_weakness,
    try_cast(fields[23] AS DOUBLE) AS water_weakness,
    try_cast(fields[24] AS DOUBLE) AS electric_weakness,
    try_cast(fields[25] AS DOUBLE) AS grass_weakness,
    try_cast(fields[26] AS DOUBLE) AS ice_weakness,
    try_cast(fields[27] AS DOUBLE) AS fighting_weakness,
    try_cast(fields[28] AS DOUBLE) AS poison_weakness,
    try_cast(fields[29] AS DOUBLE) AS ground_weakness,
    try_cast(fields[30] AS DOUBLE) AS flying_weakness,
    try_cast(fields[31] AS DOUBLE) AS psychic_weakness,
    try_cast(fields[32] AS DOUBLE) AS bug_weakness,
    try_cast(fields[33] AS DOUBLE) AS rock_weakness,
    try_cast(fields[34] AS DOUBLE) AS ghost_weakness,
    try_cast(fields[35] AS DOUBLE) AS dragon_weakness,
    try_cast(fields[36] AS DOUBLE) AS dark_weakness,
    try_cast(fields[37] AS DOUBLE) AS steel_weakness,
    try_cast(fields[38] AS DOUBLE) AS fairy_weakness,
    try_cast(fields[39] AS BIGINT) AS capturing_rate,
    try_cast(fields[40] AS DOUBLE) AS gender_male_ratio,
    try_cast(fields[41] AS BIGINT) AS egg_steps,
    try_cast(fields[42] AS BIGINT) AS egg_cycles
FROM arranged
