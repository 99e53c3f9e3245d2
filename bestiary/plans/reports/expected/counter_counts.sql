WITH creatures AS (
    SELECT
        row_number() OVER () AS entry,
        id,
        gen,
        speed,
        list_position(${_types}, lower(trim(type_1, ' '))) AS type_no,
        list_value(*COLUMNS('_weakness')) AS factors
    FROM raw_creatures
    WHERE gen IS NOT NULL AND speed IS NOT NULL
),
rivals AS (SELECT gen, speed, type_no, count(*) AS alike FROM creatures GROUP BY ALL)
SELECT
    own.id,
    own.gen,
    own.speed,
    coalesce(sum(alike), 0)::BIGINT AS faster_rows,
    coalesce(sum(alike) FILTER (nullif(factors[rivals.type_no], 'NaN'::DOUBLE) > 1), 0)::BIGINT AS counters
FROM creatures AS own
LEFT JOIN rivals ON rivals.gen = own.gen AND rivals.speed > own.speed
GROUP BY entry, own.id, own.gen, own.speed
