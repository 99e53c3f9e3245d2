WITH entrants AS (
    SELECT id, gen, hp, attack, defense, sp_attack, sp_defense, speed, ${_base_stats} AS base_stats
    FROM raw_creatures
    WHERE gen IS NOT NULL AND COLUMNS('hp|attack|defense|speed') BETWEEN 1 AND 255
)
FROM entrants AS own
ANTI JOIN entrants AS rival
    ON rival.gen = own.gen AND rival.base_stats > own.base_stats
    AND rival.hp >= own.hp AND rival.attack >= own.attack AND rival.defense >= own.defense
    AND rival.sp_attack >= own.sp_attack AND rival.sp_defense >= own.sp_defense AND rival.speed >= own.speed
