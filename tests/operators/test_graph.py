from random import Random

import pytest

from bestiary.operators.graph import Graph
from bestiary.operators.materialize import materialize_with_size, reset_size_estimate
from tests.builders import make_df
from tests.comparison import rows_of

# Ids above 2^53 would collide if they were ever cast to double.
FIRST_ID = 2**60


def random_edges(seed, num_nodes=60):
    """Return shuffled ids and mostly forward edges, including a fan-in hub, duplicates, a cycle and a self-loop."""
    random = Random(seed)
    ids = random.sample(range(FIRST_ID, FIRST_ID + num_nodes), num_nodes)
    index_pairs = [sorted(random.sample(range(num_nodes), 2)) for _ in range(80)]
    index_pairs += [(index, 30) for index in range(30)] + [
        (30, 31),
        (30, 31),
        (50, 52),
        (52, 50),
        (55, 55),
    ]
    return ids, [(ids[source], ids[target]) for source, target in index_pairs]


def make_graph(spark, edges):
    return Graph.from_edges(make_df(spark, edges, "source bigint, target bigint"))


def make_nodes_df(spark, ids):
    return make_df(spark, [(id,) for id in ids], "node bigint")


@pytest.mark.parametrize("seed", [1, 7])
def test_nearest_seed_matches_breadth_first_search(any_spark, seed):
    ids, edges = random_edges(seed)
    seed_nodes = [ids[2], ids[9], ids[40], -5]
    expected = {node: (0, node) for node in seed_nodes}
    for hops in range(len(ids)):
        for source, target in edges:
            if expected.get(source, (None,))[0] == hops:
                candidate = (hops + 1, expected[source][1])
                expected[target] = min(expected.get(target, candidate), candidate)

    actual_df = (
        make_graph(any_spark, edges)
        .nearest_seed(make_nodes_df(any_spark, seed_nodes))
        .rows
    )
    assert rows_of(actual_df) == sorted(
        (node, *label) for node, label in expected.items()
    )


@pytest.mark.parametrize("seed", [1, 7])
def test_waves_match_topological_levels(any_spark, seed):
    ids, edges = random_edges(seed)
    expected = {}
    for wave in range(1, len(ids)):
        blocked_ids = {target for source, target in edges if source not in expected}
        expected |= {
            id: wave for id in ids if id not in blocked_ids and id not in expected
        }

    actual_df = make_graph(any_spark, edges).waves(make_nodes_df(any_spark, ids))
    assert rows_of(actual_df) == [(id, expected.get(id)) for id in sorted(ids)]
    assert 0 < len(expected) < len(ids)


@pytest.mark.parametrize("id_of", ["bigint", "xxhash64"])
def test_long_chain_is_fully_traversed(spark, id_of):
    edges_df = spark.range(20_000).selectExpr(
        f"{id_of}(id) AS source", f"{id_of}(id + 1) AS target"
    )
    chain = Graph.from_edges(edges_df)
    reachable = chain.nearest_seed(spark.sql(f"SELECT {id_of}(0L) AS node"))
    assert reachable.count == 20_001
    assert (
        chain.waves(reachable.rows)
        .where(f"NOT (node = {id_of}(hops) AND wave <=> hops + 1)")
        .isEmpty()
    )


def test_hops_and_waves_on_deep_chain_with_hub_and_cycle(spark):
    ids = Random(0).sample(range(FIRST_ID, 2 * FIRST_ID), 6000)
    index_pairs = (
        [(n, n + 1) for n in range(2999)]
        + [(500, n) for n in range(3000, 6000)]
        + [(2500, 2000), (100, 1100)]
    )
    graph = make_graph(
        spark, [(ids[source], ids[target]) for source, target in index_pairs]
    )
    actual_df = graph.waves(graph.nearest_seed(make_nodes_df(spark, ids[:1])).rows)
    expected_chain = [
        (ids[n], n if n < 1100 else n - 999, n + 1 if n < 2000 else None)
        for n in range(3000)
    ]
    assert rows_of(actual_df, "node", "hops", "wave") == sorted(
        expected_chain + [(id, 501, 502) for id in ids[3000:]]
    )


def test_resets_size_estimate_inflated_by_self_joins(spark):
    def get_size_estimate(measured):
        return int(
            measured.rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        )

    measured = materialize_with_size(spark.range(1000))
    for _ in range(2):
        measured = materialize_with_size(measured.rows.join(measured.rows, "id"))
    after_reset = reset_size_estimate(measured)
    assert get_size_estimate(after_reset) < 10**6 < get_size_estimate(measured)
    assert rows_of(after_reset.rows) == rows_of(measured.rows)
