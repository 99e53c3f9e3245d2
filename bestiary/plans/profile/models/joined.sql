-- Every combination of base, battle and reproduction rows that share an id.
-- The few ids that would overload a task are joined apart. The source with most of such an id's rows deals
-- them out in turn over several salts, in an order that a retry repeats; the others repeat theirs under every salt.
-- The sources are always merged: for a reader of few columns, Spark would broadcast all their ids.
-- The WITH belongs to the salted half alone. Around the whole query it would keep readers' filters from the scans.
SELECT /*+ MERGE(battle_rows, repro_rows) */ *
FROM (SELECT * FROM ${base} WHERE NOT ${is_hot})
JOIN (SELECT * FROM ${battle} WHERE NOT ${is_hot}) AS battle_rows USING (id)
JOIN (SELECT * FROM ${repro} WHERE NOT ${is_hot}) AS repro_rows USING (id)
UNION ALL (
    WITH hot_rows AS (
        SELECT /*+ BROADCAST(hot) */ *, xxhash64(to_json(struct(base, battle, repro))) AS turn
        FROM (
            SELECT 0 AS side, id, struct(* EXCEPT (id)) AS base, NULL AS battle, NULL AS repro FROM ${base}
            UNION ALL SELECT 1, id, NULL, struct(* EXCEPT (id)), NULL FROM ${battle}
            UNION ALL SELECT 2, id, NULL, NULL, struct(* EXCEPT (id)) FROM ${repro}
        )
        JOIN ${hot_ids} AS hot ON xxhash64(id) = _key_hash
    ),
    salted AS (
        SELECT
            side, id, base, battle, repro,
            explode(if(side = _largest_table, array(int(place % _salts)), sequence(0, _salts - 1))) AS salt
        FROM (
            SELECT *, monotonically_increasing_id() + spark_partition_id() AS place FROM (TABLE hot_rows SORT BY turn)
        )
    )
    SELECT /*+ MERGE(second, third) */ id, base.*, battle.*, repro.*
    FROM (SELECT /*+ REPARTITION(${partitions}, id, salt) */ id, salt, base FROM salted WHERE side = 0)
    JOIN (SELECT /*+ REPARTITION(${partitions}, id, salt) */ id, salt, battle FROM salted WHERE side = 1) AS second
        USING (id, salt)
    JOIN (SELECT /*+ REPARTITION(${partitions}, id, salt) */ id, salt, repro FROM salted WHERE side = 2) AS third
        USING (id, salt)
)
