"""A hierarchical Pitman-Yor bigram model (Teh, 2006), trained on a full corpus and used by ``perplexity``.

In Chinese restaurant process terms, each context has a restaurant whose customers are the words that follow it. Each
of its tables adds one customer (the ``guests`` column) to the parent restaurant, which all contexts share. The
parent's base distribution is uniform over the vocabulary plus one unknown word.

A Gibbs sweep (see ``seating``) takes two shuffles. Each bigram bucket samples its table counts and sends per-word
statistics to the vocabulary partitions, which sample the parent's table counts and return new draws. Counts are never
pruned: the model is a few DataFrames that grow with the corpus (see ``word_pairs``).
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from bestiary.llm.frames import Store, working_tables
from bestiary.llm.ragged import as_binary, from_binary, run_offsets, sorted_unique
from bestiary.llm.seating import RestaurantPrior
from bestiary.llm.tasks import iter_chunks, map_chunks
from bestiary.llm.word_pairs import (
    END_TOKEN,
    PAIRS_SCHEMA,
    broadcast,
    assign_buckets,
    shuffle_and_apply,
    filter_not_null,
    concat_with_null_fill,
    pack,
    pack_pairs,
    pack_single_row,
    pair_hashes,
    pair_keys,
    hash_tokens,
    unpack,
    unpack_pairs,
)
from bestiary.operators.shape import stack

_CHUNKS_PER_COUNT = 8
_REPEATED_PAIRS_SCHEMA = "bucket long, words binary, ends binary, counts binary"
_REPORTS_SCHEMA = (
    "part long, bucket long, reported binary, joined binary, tables binary"
)
_RESULTS_SCHEMA = "part long, bucket long, draws binary, tables binary, seating binary, guests long, served long"


@dataclass(frozen=True)
class PitmanYorConfig:
    """Priors for both levels, the number of burn-in and sampling sweeps, and per-task size limits."""

    contexts: RestaurantPrior = RestaurantPrior(discount=0.8, strength=100.0)
    parent: RestaurantPrior = RestaurantPrior(discount=0.6, strength=100.0)
    burn_in: int = 2
    samples: int = 3
    seed: int = 0
    common_words: int = 1 << 20
    bucket_tokens: int = 1 << 20


@dataclass(frozen=True)
class BigramModel:
    """A trained bigram model. Its DataFrames store arrays packed into binary columns.

    common: the sorted hashes of the common words and their ids, which are assigned by frequency rank.
    words: for each vocabulary partition (``part``), its sorted ``words`` and their ``counts``.
    pairs: for each ``bucket``, one row of sorted singleton pairs and one row of repeated pairs with their ``counts``.
    seatings: for each ``sample``, the table counts (``tables``) of each bucket's repeated pairs, and each partition's
        ``seating``: per word, its customer and table counts in the parent and the table count of its own restaurant.
    parent_totals: the parent's total customer and table counts for each sample.
    """

    settings: PitmanYorConfig
    tokens: int
    vocabulary_size: int
    common: tuple[np.ndarray, np.ndarray]
    words: DataFrame | None = None
    pairs: DataFrame | None = None
    seatings: DataFrame | None = None
    parent_totals: tuple[tuple[int, int], ...] = ()

    @property
    def buckets(self) -> int:
        return max(
            math.ceil(self.tokens / self.settings.bucket_tokens),
            1 + min(self.tokens >> 16, 7),
        )

    @property
    def parts(self) -> int:
        return max(self.buckets // 4, self.vocabulary_size >> 18, min(self.buckets, 8))


def fit_bigram_model(
    docs: DataFrame, persist: Store, settings: PitmanYorConfig | None = None
) -> BigramModel:
    """Train on the ``text`` of every row, including duplicates. The model's DataFrames are written with ``persist``.

    Text is split on ASCII whitespace, A to Z are lowercased, and an end token is appended. A null or empty text has
    only the end token. Words are identified by 64-bit hashes. A model trained on an empty corpus contains only the
    unknown word. Training is deterministic for a given corpus and settings, regardless of partitioning.
    """
    settings, texts = settings or PitmanYorConfig(), docs.select("text")
    with working_tables(docs) as store:
        partial_counts = texts.mapInArrow(_count_words, "word long, count long")
        counts = store(
            partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
        )
        histogram = sorted(
            counts.groupBy(F.length(F.bin("count")))
            .agg(F.count("*"), F.sum("count"))
            .collect()
        )[::-1]
        num_tokens = sum(row[2] for row in histogram)
        sizes = np.cumsum([0, *(row[1] for row in histogram)])
        # The minimum count for a common word is the lowest power of two that selects at most ``common_words`` words.
        excluded_bins = [
            row[0]
            for row, size in zip(histogram, sizes[1:], strict=True)
            if size > settings.common_words
        ]
        model = BigramModel(
            settings,
            num_tokens,
            int(sizes[-1]),
            _collect_common_words(counts, 2 ** max(excluded_bins, default=0)),
        )
        with broadcast(docs.sparkSession, model.common) as common:
            words = persist(_pack_words(counts, model.parts))
            pairs = persist(_count_pairs(texts, common, model.buckets))
            repeated_pairs = store(_select_repeated_pairs(pairs, common, model.parts))
        return _sample_seatings(
            replace(model, words=words, pairs=pairs), repeated_pairs, store, persist
        )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for tokens in batched(
        (hash_tokens(chunk["text"])[0] for chunk in iter_chunks(batches)),
        _CHUNKS_PER_COUNT,
    ):
        yield pa.record_batch(
            list(np.unique(np.concatenate(tokens), return_counts=True)),
            ["word", "count"],
        )


def _collect_common_words(
    counts: DataFrame, min_count: int
) -> tuple[np.ndarray, np.ndarray]:
    frequent = counts.where(
        (F.col("count") >= min_count) & (F.col("word") != END_TOKEN)
    ).toArrow()
    by_frequency = np.append(
        END_TOKEN,
        frequent.sort_by([("count", "descending"), ("word", "ascending")])["word"],
    )
    word_ids = np.argsort(by_frequency)
    return by_frequency[word_ids], word_ids.astype(np.int32)


def _pack_words(counts: DataFrame, num_partitions: int) -> DataFrame:
    def pack_partition(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("word")
        words, counts = (
            pack_single_row(rows[name].to_numpy()) for name in ("word", "count")
        )
        return pa.table({"part": rows["part"][:1], "words": words, "counts": counts})

    partitioned = counts.withColumn("part", F.pmod("word", F.lit(num_partitions)))
    return shuffle_and_apply(
        [partitioned], "part", pack_partition, "part long, words binary, counts binary"
    )


def _count_pairs(texts: DataFrame, common: Broadcast, num_buckets: int) -> DataFrame:
    num_common = len(common.value[0])

    def count_chunk(chunk: pa.RecordBatch) -> dict:
        tokens, _ = hash_tokens(chunk["text"])
        hashes = pair_hashes(tokens)
        order = np.argsort(hashes)
        runs = run_offsets(hashes[order])
        distinct_idx = order[runs[:-1]]
        counts = np.diff(runs).astype(np.int32)
        return pack_pairs(
            tokens,
            common,
            distinct_idx,
            assign_buckets(hashes[distinct_idx], num_buckets),
            counts=counts,
        )

    def merge_counts(rows: pa.Table) -> pa.Table:
        rare = sorted_unique(unpack(rows, "rare"))
        counts = unpack(rows, "counts", np.int32)
        all_keys = pair_keys(unpack_pairs(rows, num_common, rare))
        keys, totals = np.unique(all_keys, return_counts=True)
        np.add.at(
            totals,
            np.searchsorted(keys, all_keys[counts > 1]),
            counts[counts > 1].astype(np.int64) - 1,
        )

        def encode_row(row_keys: np.ndarray) -> dict:
            word_ids = np.column_stack([row_keys >> 32, row_keys]).astype(np.int32)
            hashes = rare[word_ids[word_ids >= num_common] - num_common]
            word_ids[word_ids >= num_common] = -1
            return {
                "bucket": rows["bucket"][:1],
                "codes": pack_single_row(word_ids),
                "rare": pack_single_row(hashes),
            }

        repeated_row = {
            **encode_row(keys[totals > 1]),
            "counts": pack_single_row(totals[totals > 1]),
        }
        return concat_with_null_fill(encode_row(keys[totals == 1]), repeated_row)

    schema = f"{PAIRS_SCHEMA}, counts binary"
    return shuffle_and_apply(
        [map_chunks(texts, count_chunk, schema)], "bucket", merge_counts, schema
    )


def _select_repeated_pairs(
    pairs: DataFrame, common: Broadcast, num_partitions: int
) -> DataFrame:
    """Select the repeated pairs for Gibbs sampling. A singleton pair always has one table, so it is skipped.

    Each bucket lists the ``words`` of its repeated pairs, sorted by partition; ``ends`` holds each pair's list indices.
    """

    def dictionary_encode(row: pa.RecordBatch) -> pa.RecordBatch:
        (hashes, word_ids), rare = common.value, sorted_unique(unpack(row, "rare"))
        hash_by_id = np.append(hashes, rare)
        hash_by_id[word_ids] = hashes
        words, word_idx = np.unique(
            hash_by_id[unpack_pairs(row, len(word_ids), rare)], return_inverse=True
        )
        order = np.argsort(words % num_partitions, kind="stable")
        encoded = {
            "words": pack_single_row(words[order]),
            "ends": pack_single_row(np.argsort(order).astype(np.int32)[word_idx]),
        }
        return pa.record_batch(
            {"bucket": row["bucket"], **encoded, "counts": row["counts"]}
        )

    return pairs.where("length(counts) > 0").mapInArrow(
        lambda batches: (
            dictionary_encode(batch.slice(i, 1))
            for batch in batches
            for i in range(len(batch))
        ),
        _REPEATED_PAIRS_SCHEMA,
    )


def _sample_seatings(
    model: BigramModel, repeated_pairs: DataFrame, store: Store, persist: Store
) -> BigramModel:
    settings = model.settings
    rng = np.random.default_rng(model.settings.seed)
    base_prob = 1 / (model.vocabulary_size + 1)
    totals = [(model.vocabulary_size, model.vocabulary_size)]
    results = []
    for iteration in range(1 + settings.burn_in + settings.samples):
        customers, tables = totals[-1]
        sweep = _GibbsSweep(
            settings,
            iteration,
            model.parts,
            parent_weight=settings.parent.draw_pulls(tables, rng) * base_prob,
            fresh_mass=rng.gamma(settings.parent.new_table_mass(tables)) * base_prob,
            total_mass=settings.parent.strength + customers,
        )
        previous_draws = [
            result.where("draws IS NOT NULL").select("bucket", "part", "draws")
            for result in results[-1:]
        ]
        reports = shuffle_and_apply(
            [repeated_pairs, *previous_draws],
            "bucket",
            sweep.seat_contexts,
            _REPORTS_SCHEMA,
        )
        result, metrics = (
            shuffle_and_apply(
                [model.words, reports], "part", sweep.seat_parent, _RESULTS_SCHEMA
            ),
            Observation(),
        )
        results.append(
            store(
                result.observe(
                    metrics, *(F.sum(name).alias(name) for name in ("guests", "served"))
                )
            )
        )
        totals.append((metrics.get["guests"] or 0, metrics.get["served"] or 0))
    samples = [
        df.withColumn("sample", F.lit(i))
        for i, df in enumerate(results[-settings.samples :])
    ]
    seatings = persist(
        stack(samples)
        .where("draws IS NULL")
        .select("sample", "bucket", "tables", "part", "seating")
    )
    return replace(
        model, seatings=seatings, parent_totals=tuple(totals[-settings.samples :])
    )


@dataclass(frozen=True)
class _GibbsSweep:
    """One Gibbs sweep. Sweep 0 only initializes the table counts to roughly their expected values under the prior.

    A word's probability in the parent is a Dirichlet draw: its own mass plus its share of the new-table mass, divided
    by the total mass. The total sums so many draws that it is treated as constant.
    """

    settings: PitmanYorConfig
    number: int
    parts: int
    parent_weight: float
    fresh_mass: float
    total_mass: float

    def seat_contexts(self, rows: pa.Table) -> pa.Table:
        """Sample table counts for one bucket and report, per word, how many customers joined an existing table."""
        bucket = rows["bucket"][0].as_py()
        words = unpack(rows, "words")
        counts = unpack(rows, "counts")
        contexts, targets = pair_indices = (
            unpack(rows, "ends", np.int32).reshape(-1, 2).T
        )
        if self.number:
            context_weights, masses = (
                unpack(
                    rows.select(["part", "draws"]).sort_by("part"), "draws", np.float32
                )
                .reshape(-1, 2)
                .T
            )
            weights = (
                context_weights[contexts]
                * (masses[targets].astype(np.float64) + self.fresh_mass)
                / self.total_mass
            )
            tables = self.settings.contexts.draw_tables(
                counts, weights, self._random(0, bucket)
            )
        else:
            tables = np.rint(counts**self.settings.contexts.discount).astype(np.int64)
        joined = np.column_stack(
            [np.bincount(idx, counts - tables, len(words)) for idx in pair_indices]
        ).astype(np.int64)
        tables_row = {"part": [bucket % self.parts], "tables": self._if_sampled(tables)}
        result = concat_with_null_fill(
            pack("part", words % self.parts, reported=words, joined=joined), tables_row
        )
        return result.append_column("bucket", [np.full(len(result), bucket)])

    def seat_parent(self, rows: pa.Table) -> pa.Table:
        """Sample parent table counts for one partition, and draw context weights and word masses for each report."""
        settings = self.settings
        partition = rows["part"][0].as_py()
        counts = unpack(rows, "counts")
        rng = self._random(1, partition)
        reports = filter_not_null(rows.select(["bucket", "reported"]), "reported")
        reported, offsets = from_binary(reports["reported"], np.int64)
        word_idx = np.searchsorted(unpack(rows, "words"), reported)
        joined = unpack(rows, "joined").reshape(-1, 2)
        context_tables, customers = (
            counts - np.bincount(word_idx, col, len(counts)).astype(np.int64)
            for col in joined.T
        )
        tables = settings.parent.draw_tables(
            customers, np.full(len(counts), self.parent_weight), rng
        )
        distinct_idx = np.flatnonzero(np.bincount(word_idx))
        draws = np.zeros((len(counts), 2), np.float32)
        draws[distinct_idx, 0] = settings.contexts.draw_pulls(
            context_tables[distinct_idx], rng
        )
        draws[distinct_idx, 1] = rng.gamma(
            customers[distinct_idx] - settings.parent.discount * tables[distinct_idx]
        )
        seating = self._if_sampled(np.column_stack([customers, tables, context_tables]))
        result = concat_with_null_fill(
            {
                "bucket": reports["bucket"],
                "draws": as_binary(draws.take(word_idx, axis=0), offsets),
            },
            filter_not_null(rows.select(["bucket", "tables"]), "tables"),
            {"seating": seating, "guests": [customers.sum()], "served": [tables.sum()]},
        )
        return result.append_column("part", [np.full(len(result), partition)])

    def _if_sampled(self, seating: np.ndarray) -> pa.Array:
        return (
            pack_single_row(seating)
            if self.number > self.settings.burn_in
            else pa.nulls(1, pa.binary())
        )

    def _random(self, level: int, group_id: int) -> np.random.Generator:
        return np.random.default_rng([self.settings.seed, self.number, level, group_id])
