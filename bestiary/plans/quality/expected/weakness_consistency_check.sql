WITH cells AS (
    SELECT id, type_1, type_2, column_name, found_value
    FROM (UNPIVOT raw_battle ON COLUMNS('_weakness') INTO NAME column_name VALUE found_value)
    WHERE type_1 IS NOT NULL AND NOT isnan(found_value)
),
counted AS (SELECT *, count(*) OVER (PARTITION BY type_1, type_2, column_name, found_value) AS alike FROM cells)
SELECT * EXCLUDE (alike), first(found_value) OVER commonest AS usual_value, first(alike) OVER commonest AS usual_rows
FROM counted
WINDOW commonest AS (PARTITION BY type_1, type_2, column_name ORDER BY alike DESC, found_value)
QUALIFY found_value != usual_value
