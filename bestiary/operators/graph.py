"""Join-based reachability and topological ordering for directed graphs of any depth.

A node with in-degree 1 is a chain node: its result depends only on its predecessor. Pointer doubling links each
chain node to the head of its chain, in a number of steps that is logarithmic in the chain's length. The remaining
nodes form a smaller, contracted graph with weighted edges. That graph is traversed iteratively, joining only the
frontier (the nodes changed by the previous iteration) to its edges.
"""

from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bestiary.operators.joins import lookup_join
from bestiary.operators.materialize import (
    Measured,
    materialize,
    materialize_with_size,
    reset_size_estimate,
)
from bestiary.operators.shape import stack

# Results are compacted into one checkpoint after this many iterations to keep query plans small.
_MAX_PARTS = 32
_DOUBLINGS_PER_ESTIMATE = 7


@dataclass(frozen=True)
class Graph:
    """A directed graph stored as distinct ``edges`` (source, target)."""

    edges: DataFrame

    @classmethod
    def from_edges(cls, edges: DataFrame) -> "Graph":
        """Build a graph from (source, target) rows, both bigint, dropping duplicate edges."""
        return cls(materialize(edges.select("source", "target").distinct()))

    def leaving(self, nodes: Measured) -> "Graph":
        """Return the subgraph of edges whose source is in the ``node`` column of ``nodes``."""
        sources = nodes.select(F.col("node").alias("source"))
        return Graph(materialize(lookup_join(self.edges, sources, ["source"], "semi")))

    def nearest_seed(self, seeds: DataFrame) -> Measured:
        """Return (node, hops, seed) for ``seeds`` (distinct values in column ``node``) and all nodes they reach.

        ``hops`` is the length of the shortest path from any seed. Ties are broken by the lowest ``seed``.
        """
        frontier = materialize_with_size(
            seeds.selectExpr("node", "0L AS hops", "node AS seed")
        )
        # No path can improve a seed's label, so drop its incoming edges to make it the head of its own chain.
        edges = lookup_join(
            self.edges,
            frontier.select(F.col("node").alias("target")),
            ["target"],
            "anti",
        )
        (chain_paths, contracted), label_parts = _contract_chains(edges), [
            frontier.rows
        ]
        num_labels = frontier.count
        while frontier.count:
            frontier = _find_improved_labels(
                _propagate_labels(contracted, frontier),
                Measured(stack(label_parts), num_labels),
            )
            label_parts = _append_part(label_parts, frontier.rows)
            num_labels = num_labels + frontier.count
        heads = materialize_with_size(_best_label_per_node(stack(label_parts)))
        return materialize_with_size(
            heads.rows.unionByName(_propagate_labels(chain_paths, heads))
        )

    def waves(self, nodes: DataFrame) -> DataFrame:
        """Add each node's topological level as ``wave``: 1 for roots, otherwise 1 + its predecessors' maximum.

        ``wave`` is null for nodes in or downstream of a cycle. The ``node`` column must include every edge's source.
        """
        chain_paths, contracted = _contract_chains(self.edges)
        roots = nodes.select("node").subtract(self.edges.select("target").distinct())
        frontier = materialize_with_size(roots.selectExpr("node", "1L AS wave"))
        resolved = [frontier.rows]
        pending = []
        num_ready = frontier.count
        while num_ready:
            messages = lookup_join(contracted, frontier, ["node"])
            messages = messages.selectExpr(
                "target AS node", "inputs", "wave + length AS wave", "1L AS arrived"
            )
            totals = stack([messages, *pending]).groupBy("node", "inputs")
            totals = totals.agg(
                F.max("wave").alias("wave"), F.sum("arrived").alias("arrived")
            )
            reached = materialize_with_size(
                totals, ready=F.expr("count_if(arrived = inputs)")
            )
            frontier = reached.where("arrived = inputs").select("node", "wave")
            num_ready = reached.figures["ready"]
            resolved = _append_part(resolved, frontier.rows)
            pending = [reached.rows.where("arrived < inputs")]
        heads = materialize_with_size(stack(resolved))
        chain_levels = lookup_join(chain_paths, heads, ["node"]).selectExpr(
            "target AS node", "wave + length AS wave"
        )
        return lookup_join(
            nodes, heads.rows.unionByName(chain_levels), ["node"], "left"
        )


def _contract_chains(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return paths (node, target, length) from chain heads: to chain nodes, and to nodes with ``inputs`` > 1.

    A cycle of chain nodes has no head, so neither it nor anything downstream of it is ever reached.
    """
    in_degrees = materialize_with_size(
        edges.groupBy("target").agg(
            F.count("*").alias("inputs"), F.min("source").alias("node")
        )
    )
    pointers = in_degrees.where("inputs = 1").select(
        "node", "target", F.expr("1L AS length"), F.expr("false AS at_head")
    )
    num_at_head = 0
    for iteration in count(1):
        next_cols = [
            F.col(name).alias(f"next_{name}") for name in ("node", "length", "at_head")
        ]
        doubled = lookup_join(
            pointers.rows.where("NOT at_head"),
            pointers.select(F.col("target").alias("node"), *next_cols),
            ["node"],
            "left",
        ).selectExpr(
            "if(next_length IS NULL, node, next_node) AS node",
            "target",
            "length + coalesce(next_length, 0) AS length",
            "coalesce(next_at_head, true) AS at_head",
        )
        paths = pointers.rows.where("at_head").unionByName(doubled).hint("rebalance")
        pointers = materialize_with_size(paths, arrived=F.count_if("at_head"))
        prev_num_at_head = num_at_head
        if (num_at_head := pointers.figures["arrived"]) in (
            prev_num_at_head,
            pointers.count,
        ):
            break
        if iteration % _DOUBLINGS_PER_ESTIMATE == 0:
            pointers = reset_size_estimate(pointers)
    chain_paths = pointers.where("at_head").select("node", "target", "length")
    fan_in_edges = lookup_join(
        edges, in_degrees.where("inputs > 1").select("target", "inputs"), ["target"]
    )
    paths_by_source = chain_paths.select(
        F.col("target").alias("source"), "node", "length"
    )
    contracted = lookup_join(
        fan_in_edges, paths_by_source, ["source"], "left"
    ).selectExpr(
        "if(length IS NULL, source, node) AS node",
        "target",
        "coalesce(length, 0) + 1 AS length",
        "inputs",
    )
    return chain_paths.rows, materialize(contracted)


def _propagate_labels(paths: DataFrame, labels: Measured) -> DataFrame:
    return lookup_join(paths, labels, ["node"]).selectExpr(
        "target AS node", "hops + length AS hops", "seed"
    )


def _find_improved_labels(candidates: DataFrame, labels: Measured) -> Measured:
    """Return each node's best candidate label if it improves on the node's existing labels.

    When ``labels`` is large, only the labels of nodes that have a candidate are shuffled.
    """
    existing = labels.rows
    if not labels.is_small:
        best = materialize_with_size(_best_label_per_node(candidates))
        candidates = best.rows
        existing = lookup_join(existing, best.select("node"), ["node"], "semi")
    combined = stack(
        [
            existing.withColumn("is_new", F.lit(False)),
            candidates.withColumn("is_new", F.lit(True)),
        ]
    )
    return materialize_with_size(
        _best_label_per_node(combined).where("is_new").drop("is_new")
    )


def _best_label_per_node(labels: DataFrame) -> DataFrame:
    min_label = F.min(F.struct(*labels.drop("node").columns))
    return labels.groupBy("node").agg(min_label.alias("best")).select("node", "best.*")


def _append_part(parts: list[DataFrame], df: DataFrame) -> list[DataFrame]:
    return (
        [*parts, df]
        if len(parts) < _MAX_PARTS
        else [materialize(stack([*parts, df]).hint("rebalance"))]
    )
