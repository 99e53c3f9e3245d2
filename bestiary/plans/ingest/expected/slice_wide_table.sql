SELECT
    'base' AS slice_name, id, name, height_inches, height_meters, weight_pounds, weight_kilograms,
    classification_info, forms, gen, is_legendary, is_mythical
FROM raw_creatures
UNION ALL BY NAME
SELECT
    'battle' AS slice_name, id, type_1, type_2, abilities, hp, attack, defense, sp_attack, sp_defense, speed,
    COLUMNS('_weakness')
FROM raw_creatures
UNION ALL BY NAME
SELECT 'repro' AS slice_name, id, capturing_rate, gender_male_ratio, egg_steps, egg_cycles
FROM raw_creatures
