-- The declared columns of the battle source, without steel_weakness, which older cuts filled wrongly.
SELECT ${raw_battle_columns} FROM ${raw_battle}
