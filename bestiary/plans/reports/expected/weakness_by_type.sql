SELECT
    lower(trim(type_1, ' ')) AS defending_type,
    replace(column_name, '_weakness', '') AS attacking_type,
    count(*) AS creatures,
    count(*) FILTER (factor = 0) AS immune,
    count(*) FILTER (factor > 0 AND factor < 1) AS resistant,
    count(*) FILTER (factor > 1) AS weak,
    avg(factor) AS mean_factor
FROM (UNPIVOT raw_creatures ON COLUMNS('_weakness') INTO NAME column_name VALUE factor)
WHERE defending_type IN ${_types} AND isfinite(factor) AND factor >= 0
GROUP BY ALL
