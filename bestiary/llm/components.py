"""Connected components by iterative contraction (Bögeholz, Brand and Todor, 2020), using DataFrame joins."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bestiary.operators.joins import lookup_join
from bestiary.operators.materialize import (
    Measured,
    materialize_with_size,
    reset_size_estimate,
)

# Each iteration cubes the planner's size estimate, so reset it periodically.
_STEPS_PER_RESET = 5


def connected_components(edges: DataFrame) -> Measured:
    """Assign each ``node`` in the edges (``a``, ``b``) a ``label``: the representative node of its component.

    Each iteration relabels every node with the minimum of itself and its neighbours, then drops self-loops.
    Iterations alternate between numeric order, which contracts a star graph immediately, and hash order,
    which converges in a logarithmic number of iterations on any graph.
    """
    edges = materialize_with_size(edges)
    label_maps = []
    while edges.count:
        endpoints_df = edges.rows.selectExpr("explode(array(a, b)) AS node", "a", "b")
        candidates_df = endpoints_df.selectExpr("node", "explode(array(a, b)) AS label")
        sort_key = (
            F.xxhash64("label", F.lit(len(label_maps)))
            if len(label_maps) % 2
            else F.col("label")
        )
        label_maps.append(
            materialize_with_size(
                candidates_df.groupBy("node").agg(
                    F.min_by("label", sort_key).alias("label")
                )
            )
        )
        relabelled_df = relabel(
            relabel(edges.rows, "a", label_maps[-1]), "b", label_maps[-1]
        )
        edges = materialize_with_size(
            relabelled_df.where("a != b")
            .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
            .distinct()
        )
        if edges.count and len(label_maps) % _STEPS_PER_RESET == 0:
            edges = reset_size_estimate(edges)
    labels = (
        label_maps.pop()
        if label_maps
        else edges.select(F.col("a").alias("node"), F.col("b").alias("label"))
    )
    for label_map in reversed(label_maps):
        labels = materialize_with_size(relabel(label_map.rows, "label", labels))
    return labels


def relabel(df: DataFrame, column: str, labels: Measured) -> DataFrame:
    """Replace each node in ``column`` with its label, leaving unmatched nodes unchanged."""
    if not labels.count:
        return df
    lookup = labels.select(
        F.col("node").alias(column), F.col("label").alias("new_label")
    )
    joined_df = lookup_join(df, lookup, [column], "left")
    return joined_df.withColumn(column, F.coalesce("new_label", column)).drop(
        "new_label"
    )
