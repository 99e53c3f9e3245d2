"""Score texts with a Pitman-Yor model, averaging its predictive probabilities over the sampled seating arrangements.

Each token's bigram is shuffled to the bucket that stores its counts, and the per-document partial sums are then merged
by input chunk. Statistics for common words are broadcast; those for rare words are looked up in their partitions.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bestiary.llm.frames import working_tables
from bestiary.llm.language_model import BigramModel, PitmanYorConfig
from bestiary.llm.ragged import (
    as_binary,
    as_lists,
    from_binary,
    offsets_to_parent_indices,
    run_offsets,
    sorted_unique,
)
from bestiary.llm.tasks import iter_chunks
from bestiary.llm.word_pairs import (
    PAIRS_SCHEMA,
    broadcast,
    assign_buckets,
    shuffle_and_apply,
    filter_not_null,
    lookup_sorted,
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
from bestiary.operators.joins import lookup_join
from bestiary.operators.materialize import materialize, materialize_with_size
from bestiary.operators.shape import stack

_SUM_DTYPES = {"n_known": np.int32, "base_score": np.float64, "score": np.float64}
_TOKEN_BATCH_SIZE = 16_384


def score_texts(docs: DataFrame, model: BigramModel, passes: int = 1) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score``, ``score`` and ``perplexity`` for each row.

    ``score`` is the log10 probability of the whole text, and ``base_score`` is an add-one smoothed unigram baseline.
    A null or empty text consists of the end token only. Rows with duplicate or null ids are scored individually,
    empty input returns no rows, and other columns are ignored. Increasing ``passes`` scores fewer documents per pass,
    which reduces peak disk usage.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    pass_id = F.pmod(F.xxhash64("text", "doc_id"), F.lit(passes))
    with broadcast(spark, model.common) as common_words, broadcast(
        spark, {"packed": _collect_common_word_stats(model)}
    ) as stats:
        predictor = _Predictor(
            model.settings, model.vocabulary_size, model.parent_totals, stats
        )
        scored = stack(
            _score(texts.where(pass_id == i), model, common_words, predictor)
            for i in range(passes)
        )
    base_score = F.col("base_score") - F.col("n_tokens") * math.log10(
        model.tokens + model.vocabulary_size + 1
    )
    return scored.withColumns(
        {
            "base_score": base_score,
            "perplexity": F.pow(10, -F.col("score") / F.col("n_tokens")),
        }
    )


def _score(
    texts: DataFrame,
    model: BigramModel,
    common_words: Broadcast,
    predictor: "_Predictor",
) -> DataFrame:
    """Score the documents of one pass.

    A skewed bucket, such as one with a very frequent bigram, is salted and its model rows are replicated.
    The ``desk`` column holds the salted bucket key.
    """
    with working_tables(texts) as store:
        bucketed = store(
            _bucket_tokens(texts, common_words, model.buckets).withColumn(
                "load", F.length("owners") / 2
            )
        )
        queries = bucketed.where("doc_ids IS NULL").drop("doc_ids", "n_tokens")
        salt_counts = F.ceil(F.sum("load") / (2 * model.settings.bucket_tokens))
        salt_counts = materialize_with_size(
            queries.groupBy("bucket").agg(salt_counts.alias("desks"))
        )

        def add_salted_key(df: DataFrame, salt_expr: str) -> DataFrame:
            salted = lookup_join(df, salt_counts, ["bucket"]).withColumn(
                "desk", F.expr(salt_expr)
            )
            return salted.withColumn(
                "desk", F.col("desk") * model.buckets + F.col("bucket")
            )

        queries = add_salted_key(queries, "pmod(xxhash64(chunk), desks)")
        table_counts = model.seatings.where("tables IS NOT NULL").select(
            "bucket", "tables"
        )
        model_rows = add_salted_key(
            stack([model.pairs, table_counts]), "explode(sequence(0, desks - 1))"
        )
        schema = f"chunk long, {', '.join(f'{name} binary' for name in ['owners', *_SUM_DTYPES])}"
        partial_sums = shuffle_and_apply(
            [queries, model_rows, _lookup_rare_word_stats(queries, model)],
            "desk",
            predictor.answer,
            schema,
        )
        chunk_docs = bucketed.where("doc_ids IS NOT NULL").select(
            "chunk", "doc_ids", "n_tokens"
        )
        schema = (
            "doc_id long, n_tokens long, n_known long, base_score double, score double"
        )
        return materialize(
            store(
                shuffle_and_apply(
                    [chunk_docs, partial_sums], "chunk", _merge_partial_sums, schema
                )
            )
        )


def _bucket_tokens(
    texts: DataFrame, common_words: Broadcast, num_buckets: int
) -> DataFrame:
    """Tokenize the texts and pack their bigrams by bucket.

    Each chunk yields one row that lists its documents, plus packed rows whose ``owners`` index into that list.
    Chunk ids are only valid within a single evaluation, so the result must be persisted before use.
    """

    def bucket_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk_id, rows in enumerate(
            iter_chunks(batches), TaskContext.get().partitionId() << 32
        ):
            tokens, offsets = hash_tokens(rows["text"])
            bucket_ids = assign_buckets(pair_hashes(tokens), num_buckets)
            chunk_offsets = np.array([0, len(rows)])
            order = np.argsort(
                bucket_ids.astype(np.min_scalar_type(num_buckets)), kind="stable"
            )
            table = concat_with_null_fill(
                pack_pairs(
                    tokens,
                    common_words,
                    order,
                    bucket_ids[order],
                    owners=offsets_to_parent_indices(offsets).astype(np.uint16)[order],
                ),
                {
                    "doc_ids": as_lists(rows["doc_id"], chunk_offsets),
                    "n_tokens": as_lists(np.diff(offsets), chunk_offsets),
                },
            )
            yield from table.append_column(
                "chunk", [np.full(len(table), chunk_id)]
            ).to_batches()

    return texts.mapInArrow(
        bucket_partition,
        f"{PAIRS_SCHEMA}, owners binary, doc_ids array<long>, n_tokens array<long>, chunk long",
    )


def _get_word_tables(model: BigramModel) -> list[DataFrame]:
    return [
        model.words,
        model.seatings.where("seating IS NOT NULL").select("part", "sample", "seating"),
    ]


def _get_word_stats(partition: pa.Table, indices: np.ndarray) -> np.ndarray:
    """Return each selected word's count, followed by its parent customers, parent tables and context tables per sample."""
    counts = unpack(partition, "counts")
    seatings = filter_not_null(
        partition.select(["sample", "seating"]), "seating"
    ).sort_by("sample")
    by_sample = unpack(seatings, "seating").reshape(len(seatings), len(counts), 3)
    return np.column_stack([counts[indices], *by_sample.take(indices, axis=1)])


def _collect_common_word_stats(model: BigramModel) -> bytes:
    """Collect the statistics of the common words as compressed bytes, ordered by word id."""

    def select_common_stats(partition: pa.Table) -> pa.Table:
        indices, is_common = lookup_sorted(
            common_words.value[0], unpack(partition, "words")
        )
        stats = zstandard.compress(
            _get_word_stats(partition, np.flatnonzero(is_common)).tobytes()
        )
        return pa.table(
            {
                "numbers": pack_single_row(common_words.value[1][indices[is_common]]),
                "figures": [stats],
            }
        )

    stats = np.zeros((len(model.common[0]), 1 + 3 * model.settings.samples), np.int64)
    with broadcast(model.words.sparkSession, model.common) as common_words:
        for word_ids, compressed in shuffle_and_apply(
            _get_word_tables(model),
            "part",
            select_common_stats,
            "numbers binary, figures binary",
        ).collect():
            values = np.frombuffer(zstandard.decompress(compressed), np.int64)
            stats[np.frombuffer(word_ids, np.int32)] = values.reshape(
                -1, stats.shape[1]
            )
    return zstandard.compress(stats)


def _lookup_rare_word_stats(queries: DataFrame, model: BigramModel) -> DataFrame:
    """Look up the rare-word statistics that each salted bucket needs, omitting out-of-vocabulary words."""
    num_partitions = model.parts

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, offsets = from_binary(batch["rare"], np.int64)
            order = np.lexsort(
                [
                    words,
                    salted_keys := np.repeat(
                        batch["desk"].to_numpy(), np.diff(offsets)
                    ),
                ]
            )
            unique_indices = order[run_offsets(words[order], salted_keys[order])[:-1]]
            yield pa.record_batch(
                pack(
                    "part",
                    words[unique_indices] % num_partitions,
                    wanted=words[unique_indices],
                    senders=salted_keys[unique_indices],
                )
            )

    def lookup_stats(partition: pa.Table) -> pa.Table:
        words = unpack(partition, "words")
        requested = unpack(partition, "wanted")
        indices, is_known = (
            lookup_sorted(words, requested)
            if len(words)
            else (requested, np.zeros(len(requested), bool))
        )
        stats = _get_word_stats(partition, indices[is_known])
        return pa.table(
            pack(
                "desk",
                unpack(partition, "senders")[is_known],
                words=requested[is_known],
                figures=stats,
            )
        )

    requests = queries.select("desk", "rare").mapInArrow(
        build_requests, "part long, wanted binary, senders binary"
    )
    return shuffle_and_apply(
        [requests, *_get_word_tables(model)],
        "part",
        lookup_stats,
        "desk long, words binary, figures binary",
    )


@dataclass(frozen=True)
class _Predictor:
    settings: PitmanYorConfig
    vocabulary_size: int
    parent_totals: tuple[tuple[int, int], ...]
    common_figures: Broadcast

    def answer(self, rows: pa.Table) -> pa.Table:
        """Compute the per-document partial sums in ``_SUM_DTYPES`` for each chunk that queries this salted bucket."""
        queries = filter_not_null(rows, "chunk")
        rare_words = sorted_unique(unpack(rows, "rare"))
        common_terms = self._common_terms()
        stats = np.zeros((len(rare_words), 1 + 3 * self.settings.samples), np.int64)
        stats[np.searchsorted(rare_words, unpack(rows, "words"))] = unpack(
            rows, "figures"
        ).reshape(-1, stats.shape[1])
        pairs = unpack_pairs(queries, len(common_terms), rare_words)
        rare_terms = self._terms(stats)
        counts = np.empty(len(pairs))
        probabilities = self._own_masses(
            pair_keys(pairs), rows, len(common_terms), rare_words
        )
        for start in range(0, len(pairs), _TOKEN_BATCH_SIZE):
            batch = slice(start, start + _TOKEN_BATCH_SIZE)
            terms = common_terms.take(pairs[batch], axis=0, mode="clip")
            is_rare = pairs[batch] >= len(common_terms)
            terms[is_rare] = rare_terms[pairs[batch][is_rare] - len(common_terms)]
            probabilities[batch] += (
                np.einsum("ts,ts->t", terms[:, 0, 1::2], terms[:, 1, 2::2])
                / self.settings.samples
            )
            probabilities[batch] /= self.settings.contexts.strength + terms[:, 0, 0]
            counts[batch] = terms[:, 1, 0]

        doc_indices, offsets = from_binary(queries["owners"], np.uint16)
        run_starts = run_offsets(doc_indices, offsets_to_parent_indices(offsets))[:-1]
        offsets, values = np.searchsorted(run_starts, offsets), [
            counts > 0,
            np.log10(counts + 1),
            np.log10(probabilities),
        ]
        sums = {
            name: as_binary(np.add.reduceat(value, run_starts, dtype=dtype), offsets)
            for (name, dtype), value in zip(_SUM_DTYPES.items(), values, strict=True)
        }
        return pa.table(
            {
                "chunk": queries["chunk"],
                "owners": as_binary(doc_indices[run_starts], offsets),
                **sums,
            }
        )

    def _own_masses(
        self, keys: np.ndarray, rows: pa.Table, num_common: int, rare_words: np.ndarray
    ) -> np.ndarray:
        """Return each bigram's count minus the discount times its mean table count, or 0 for an unseen bigram."""
        discount = self.settings.contexts.discount
        masses = np.zeros(len(keys))
        order = np.argsort(keys)
        mean_tables = (
            unpack(rows, "tables").reshape(self.settings.samples, -1).mean(axis=0)
        )
        discounted_counts = unpack(rows, "counts") - discount * mean_tables
        keys = keys[order]
        for row_index in np.flatnonzero(
            pc.and_(pc.is_null(rows["chunk"]), pc.is_valid(rows["codes"]))
        ):
            if len(
                seen_keys := pair_keys(
                    unpack_pairs(rows.slice(row_index, 1), num_common, rare_words)
                )
            ):
                indices, is_seen = lookup_sorted(seen_keys, keys)
                masses[order[is_seen]] = (
                    discounted_counts[indices[is_seen]]
                    if rows["counts"][row_index].is_valid
                    else 1 - discount
                )
        return masses

    def _terms(self, stats: np.ndarray) -> np.ndarray:
        """Return each word's count and, per sample, its new-table mass as a context and its parent probability."""
        parent = self.settings.parent
        terms = np.empty((len(stats), 1 + 2 * self.settings.samples))
        terms[:, 0] = stats[:, 0]
        for sample, (total_customers, total_tables) in enumerate(self.parent_totals):
            customers, tables, context_tables = stats[
                :, 1 + 3 * sample : 4 + 3 * sample
            ].T
            base_mass = parent.new_table_mass(total_tables) / (self.vocabulary_size + 1)
            terms[:, 1 + 2 * sample] = self.settings.contexts.new_table_mass(
                context_tables
            )
            terms[:, 2 + 2 * sample] = (
                customers - parent.discount * tables + base_mass
            ) / (parent.strength + total_customers)
        return terms

    def _common_terms(self) -> np.ndarray:
        """Return the terms of the common words, decoded once per worker and cached in its copy of the broadcast."""
        cache = self.common_figures.value
        if "terms" not in cache:
            stats = np.frombuffer(zstandard.decompress(cache["packed"]), np.int64)
            cache["terms"] = self._terms(
                stats.reshape(-1, 1 + 3 * self.settings.samples)
            )
        return cache["terms"]


def _merge_partial_sums(rows: pa.Table) -> pa.Table:
    doc_ids = pc.list_flatten(rows["doc_ids"])
    doc_indices = unpack(rows, "owners", np.uint16)
    sums = {
        name: np.bincount(doc_indices, unpack(rows, name, dtype), len(doc_ids))
        for name, dtype in _SUM_DTYPES.items()
    }
    sums["n_known"] = sums["n_known"].astype(np.int64)
    return pa.table(
        {"doc_id": doc_ids, "n_tokens": pc.list_flatten(rows["n_tokens"]), **sums}
    )
