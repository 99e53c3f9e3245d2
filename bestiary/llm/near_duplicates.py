"""Near-duplicate detection with bottom-k sketches from a single hash function.

1. Documents with the same shingle set are collapsed into one *node*.
2. An inverted index is built over the sketch values. Similar sets share many values, so each node can be omitted from
   the posting lists of its most frequent ones without missing a match (prefix filtering). This keeps boilerplate out.
3. Posting lists with the same first member form a *neighbourhood*, which is compared in *tiles* of bounded size.
   Within a tile, overlaps generate candidate pairs, the union sketch's estimate filters them, and only then are texts
   joined to compute the exact Jaccard similarity. A tile emits one edge per node it connects, rather than all pairs.
4. The first pass assigns each node to only one or two tiles. It runs in linear time and connects even very large
   near-duplicate clusters. The second pass is exhaustive, but only covers unconnected nodes that share a posting list.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bestiary.llm.components import connected_components, relabel
from bestiary.llm.frames import (
    ROW_KEY,
    Store,
    select_keyed_rows,
    select_keyed_texts,
    with_struct_fields,
    working_tables,
)
from bestiary.llm.sketches import Similarity
from bestiary.llm.tasks import map_whole_groups, make_text_udf
from bestiary.operators.joins import lookup_join
from bestiary.operators.materialize import Measured, materialize, materialize_with_size

_TILE_KEY = ["home", "row_block", "column_block"]
# Minimum weight of a set, in shingles. This also bounds the number of sets per block.
_MIN_WEIGHT = 1024


def group_near_duplicates(
    docs: DataFrame, similarity: Similarity | None = None, block_shingles: int = 1 << 19
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the component's smallest id) and ``kept`` per document.

    Text is split on ASCII whitespace and A to Z are lowercased. A text shorter than the shingle size is one shingle.
    A text that is null or has no words has no shingles and never matches. Texts are compared in full.
    A document is kept if its id equals its component id, so rows with the same id can all be kept; null ids sort last.
    There is one output row per input row, so empty input gives empty output. Other columns are ignored.
    """
    return _find_duplicate_components(
        docs, similarity or Similarity(), block_shingles
    ).drop(*ROW_KEY)


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity | None = None, block_shingles: int = 1 << 19
) -> DataFrame:
    """Return the documents that ``group_near_duplicates`` marks as kept, with all their columns.

    Rows with the same id and text are deduplicated.
    """
    kept_keys = (
        _find_duplicate_components(docs, similarity or Similarity(), block_shingles)
        .where("kept")
        .select(ROW_KEY)
    )
    row_number = F.row_number().over(Window.partitionBy(ROW_KEY).orderBy(ROW_KEY))
    deduplicated = (
        select_keyed_rows(docs).withColumn("copy", row_number).where("copy = 1")
    )
    return deduplicated.join(
        kept_keys.distinct().hint("merge"), ROW_KEY, "semi"
    ).select("row.*")


def _find_duplicate_components(
    docs: DataFrame, similarity: Similarity, block_shingles: int
) -> DataFrame:
    texts = select_keyed_texts(docs)
    sketch_udf = make_text_udf(
        similarity.sketch,
        "struct<n_shingles: bigint, fingerprint: binary, sketch: array<bigint>>",
    )
    with working_tables(docs) as store:
        sketched = store(with_struct_fields(texts, sketch_udf("text")).drop("text"))
        nodes = store(
            sketched.where("n_shingles > 0")
            .groupBy("fingerprint", "n_shingles", "sketch")
            .agg(
                F.min("doc_id").alias("doc_id"),
                *(F.first(name).alias(name) for name in ROW_KEY),
            )
            .withColumn("node", F.monotonically_increasing_id())
        )
        labelled = nodes.select("fingerprint", "doc_id", F.col("node").alias("label"))
        for labels in _run_labeling_passes(
            nodes, texts, similarity, block_shingles, store
        ):
            labelled = relabel(labelled, "label", labels)
        labelled = materialize(labelled)
        component_ids = labelled.groupBy("label").agg(
            F.min("doc_id").alias("component_id")
        )
        component_lookup = lookup_join(labelled, component_ids, ["label"]).select(
            "fingerprint", "component_id"
        )
        joined = lookup_join(
            sketched.drop("sketch"), component_lookup, ["fingerprint"], "left"
        )
        component_id = F.coalesce("component_id", "doc_id").alias("component_id")
        is_kept = F.col("doc_id").eqNullSafe(F.col("component_id"))
        return materialize(
            joined.select(*ROW_KEY, "doc_id", "n_shingles", component_id).withColumn(
                "kept", is_kept
            )
        )


def _run_labeling_passes(
    nodes: DataFrame,
    texts: DataFrame,
    similarity: Similarity,
    block_shingles: int,
    store: Store,
) -> list[Measured]:
    """Return label mappings to apply in order: the first pass labels nodes, and the second, if needed, merges labels."""
    postings = store(_build_postings(nodes, similarity))
    indexed_nodes = nodes.join(
        postings.select("node").distinct(), "node", "semi"
    ).select(*ROW_KEY, "node")
    indexed_texts = store(
        lookup_join(texts, indexed_nodes, ROW_KEY).select("node", "text").distinct()
    )

    def find_components(tiles: DataFrame) -> Measured:
        return connected_components(
            store(
                _links(tiles, nodes.select("node", "sketch"), indexed_texts, similarity)
            )
        )

    initial_labels = find_components(_build_sample_tiles(postings, block_shingles))
    members = relabel(
        postings.drop("home").withColumn("label", F.col("node")),
        "label",
        initial_labels,
    )
    label_ranges = members.groupBy("value").agg(
        F.min("label").alias("home"), F.max("label").alias("last")
    )
    unresolved = materialize_with_size(label_ranges.where("home < last").drop("last"))
    if not unresolved.count:
        return [initial_labels]
    neighbours = materialize(
        lookup_join(members, unresolved, ["value"]).drop("value").distinct()
    )
    return [
        initial_labels,
        find_components(_build_all_tiles(neighbours, block_shingles)),
    ]


def _build_postings(nodes: DataFrame, similarity: Similarity) -> DataFrame:
    """Build the inverted index as rows of ``value``, ``node``, ``weight`` and ``home`` (the value's smallest node id).

    Two sets that pass the similarity estimate share at least m sketch values. The rarest shared value cannot be
    among the m - 1 most frequent values of either sketch, so those are not indexed.
    """
    sketch_values = nodes.select(
        "node", "n_shingles", F.explode("sketch").alias("value")
    )
    value_stats = sketch_values.groupBy("value").agg(
        F.count("*").alias("holders"), F.min("node").alias("home")
    )
    frequency_rank = F.row_number().over(
        Window.partitionBy("node").orderBy(F.desc("holders"), "value")
    )
    min_overlap = F.least(
        F.lit(similarity.least_agreement),
        F.expr(f"({similarity.percent} * n_shingles + 99) DIV 100"),
    )
    return (
        lookup_join(sketch_values, value_stats.where("holders > 1"), ["value"])
        .withColumn("is_posted", frequency_rank >= min_overlap)
        .where("is_posted")
        .select(
            "value",
            "node",
            F.greatest("n_shingles", F.lit(_MIN_WEIGHT)).alias("weight"),
            "home",
        )
    )


def _build_sample_tiles(postings: DataFrame, block_shingles: int) -> DataFrame:
    """Tile each node in its first neighbourhood only. Large ones are hash-partitioned twice so their blocks overlap."""
    members = materialize(
        postings.groupBy("node", "weight").agg(F.min("home").alias("home"))
    )
    block_counts = members.groupBy("home").agg(
        F.ceil(F.sum("weight") / block_shingles).alias("blocks")
    )
    salts = F.explode(F.expr("if(blocks > 1, array(0L, 1L), array(0L))"))
    salted = lookup_join(members, block_counts, ["home"]).withColumn("row_block", salts)
    block = F.pmod(F.xxhash64("node", "row_block"), "blocks").alias("column_block")
    return salted.select(
        "home", "row_block", block, "node", F.col("node").alias("label")
    )


def _build_all_tiles(members: DataFrame, block_shingles: int) -> DataFrame:
    """Build tiles covering all pairs in each neighbourhood. Pairs within its largest component may be skipped."""

    def count_blocks(weight: Column) -> Column:
        return F.ceil(weight / block_shingles)

    total_weight = F.sum("weight")
    max_weight = F.max("weight")
    component_weights = members.groupBy("home", "label").agg(
        total_weight.alias("weight")
    )
    layout = component_weights.groupBy("home").agg(
        F.when(total_weight > block_shingles, F.max_by("label", "weight")).alias(
            "main"
        ),
        F.when(total_weight > block_shingles, count_blocks(max_weight))
        .otherwise(0)
        .alias("main_blocks"),
        count_blocks(total_weight - max_weight).alias("other_blocks"),
    )
    block = "if(label = main, other_blocks + pmod(xxhash64(node), main_blocks), pmod(xxhash64(node), other_blocks))"
    paired_blocks = (
        "explode(sequence(0L, other_blocks + if(label = main, 0, main_blocks) - 1))"
    )
    return (
        lookup_join(members, layout, ["home"])
        .selectExpr(
            "home", "node", "label", f"{block} AS own", f"{paired_blocks} AS other"
        )
        .selectExpr(
            "home",
            "least(own, other) AS row_block",
            "greatest(own, other) AS column_block",
            "node",
            "label",
        )
    )


def _links(
    tiles: DataFrame, sketches: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return enough edges (``a``, ``b``) between labels to connect all similar nodes within each tile."""

    def iter_tiles(batch: pa.RecordBatch, offsets: np.ndarray):
        labels = batch["label"].to_numpy()
        tile_sketches = batch["sketch"]
        for tile in map(slice, offsets[:-1].tolist(), offsets[1:].tolist()):
            if tile.stop - tile.start > 1:
                yield tile, similarity.plausible_pairs(
                    tile_sketches[tile], labels[tile]
                )

    def filter_candidates(batch: pa.RecordBatch, offsets: np.ndarray) -> dict:
        has_candidate = np.zeros(len(batch), bool)
        for tile, is_candidate in iter_tiles(batch, offsets):
            has_candidate[tile] = is_candidate.any(axis=1)
        return {name: batch[name].filter(has_candidate) for name in batch.column_names}

    def verify_candidates(batch: pa.RecordBatch, offsets: np.ndarray) -> dict:
        shingle_sets = similarity.shingle_sets(batch["text"])
        labels = batch["label"].to_numpy()
        merged_labels = labels.copy()
        for tile, is_candidate in iter_tiles(batch, offsets):
            merged_labels[tile] = similarity.link(
                shingle_sets[tile], is_candidate, labels[tile]
            )
        return {
            "a": merged_labels[merged_labels != labels],
            "b": labels[merged_labels != labels],
        }

    sketched = tiles.join(sketches.hint("merge"), "node")
    candidates = map_whole_groups(
        sketched, _TILE_KEY, filter_candidates, sketched.schema.toDDL()
    )
    return map_whole_groups(
        candidates.join(texts.hint("merge"), "node"),
        _TILE_KEY,
        verify_candidates,
        "a long, b long",
    )
