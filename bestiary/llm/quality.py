"""A quality classifier: kernel ridge regression on text statistics, calibrated by isotonic regression.

Random Fourier features (Rahimi and Recht, 2007) approximate the Gaussian kernel with a fixed-width linear model. Each
partition computes partial sums of the normal equations, so training uses all labelled rows but collects only the sums.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bestiary.llm.ragged import as_lists, from_lists
from bestiary.llm.tasks import make_text_udf
from bestiary.llm.text_statistics import STATISTICS, compute_text_statistics
from bestiary.operators.joins import lookup_join
from bestiary.operators.materialize import materialize_with_aggregates

_ROW_BATCH_SIZE = 2048
# A partition's partial sums take megabytes regardless of its row count, so small partitions are coalesced.
_ROWS_PER_SUM = 16_384
_CHUNK_BYTES = 1 << 20
# Bin width for ridge scores during calibration.
_SCORE_STEP = 1 / 256
# Floor on the standard deviation, so standardization doesn't over-amplify near-constant statistics.
_MIN_DEVIATION = 0.05


@dataclass(frozen=True)
class FourierFeatures:
    """Random Fourier features, whose inner products approximate a Gaussian kernel."""

    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(
        cls, length_scales: np.ndarray, num_features: int, seed: int
    ) -> "FourierFeatures":
        rng = np.random.default_rng(seed)
        frequencies = (
            rng.standard_normal((len(length_scales), num_features))
            / length_scales[:, None]
        )
        return cls(frequencies, rng.uniform(0, 2 * np.pi, num_features))

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        return np.sqrt(2 / len(self.phases)) * np.cos(
            statistics @ self.frequencies + self.phases
        )


@dataclass(frozen=True)
class QualityModel:
    """Ridge ``weights`` and a ``calibration`` curve: ascending ridge scores in row 0, their probabilities in row 1."""

    features: FourierFeatures
    weights: np.ndarray
    calibration: np.ndarray

    def probabilities(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            np.interp(
                self.features(compute_text_statistics(texts)) @ self.weights,
                *self.calibration,
            )
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    features: int = 512,
    bandwidth: float = 1.0,
    ridge: float = 0.1,
    seed: int = 0,
) -> QualityModel:
    """Fit the classifier on all documents that have a label in ``labels`` (``doc_id``, ``quality`` of 0 or 1).

    Other label values and null ids are ignored. Multiple labels for one id are averaged, and duplicate documents count
    as separate examples. With no labels, every score is 0.5. The kernel width is ``bandwidth`` times the typical
    distance of a text's standardized statistics from the mean.
    """
    valid_labels = labels.where(
        F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1)
    )
    targets = valid_labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.avg("quality").alias("target")
    )
    statistics_udf = make_text_udf(_statistics_as_lists, "array<double>", _CHUNK_BYTES)
    doc_stats = docs.select(
        F.col("doc_id").cast("long"), statistics_udf("text").alias("statistics")
    )
    examples, aggregates = materialize_with_aggregates(
        lookup_join(doc_stats, targets, ["doc_id"]).drop("doc_id"),
        count=F.count("*"),
        base_rate=F.avg("target"),
        **{
            name: F.stddev_pop(F.col("statistics")[i])
            for i, name in enumerate(STATISTICS)
        },
    )
    stddevs = np.array(
        [max(aggregates[name] or 0, _MIN_DEVIATION) for name in STATISTICS]
    )
    feature_map = FourierFeatures.draw(
        stddevs * bandwidth * np.sqrt(len(STATISTICS)), features, seed
    )
    if (base_rate := aggregates["base_rate"]) is None:
        return QualityModel(feature_map, np.zeros(features), np.array([[0.0], [0.5]]))
    examples = examples.coalesce(1 + aggregates["count"] // _ROWS_PER_SUM)
    equations = _build_normal_equations(examples, feature_map, base_rate)
    # Avoid ``inv``: its threaded LU factorization can deadlock in a process that has forked to start the JVM.
    eigenvalues, eigenvectors = np.linalg.eigh(equations[:, :-1])
    inverse = eigenvectors / (eigenvalues + ridge) @ eigenvectors.T
    weights = inverse @ equations[:, -1]
    return QualityModel(
        feature_map,
        weights,
        _fit_calibration(examples, feature_map, weights, inverse, base_rate),
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the probability of good quality, and ``predicted``, which is 1 if the score is at least 0.5.

    Existing columns with those names are replaced. The score depends only on the full text; null is treated as empty.
    Every row is scored, including duplicates, without a shuffle. Empty input returns no rows.
    """
    scored = docs.withColumn(
        "score", make_text_udf(model.probabilities, "double", _CHUNK_BYTES)("text")
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def isotonic_fit(
    scores: np.ndarray, target_sums: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Run pool-adjacent-violators on ascending scores. Return each pool's mean score (row 0) and mean target (row 1)."""
    pools: list[np.ndarray] = []
    for pool in np.column_stack([scores * counts, target_sums, counts]):
        while pools and pools[-1][1] * pool[2] >= pool[1] * pools[-1][2]:
            pool = pool + pools.pop()
        pools.append(pool)
    sums = np.array(pools).T
    return sums[:2] / sums[2]


def _statistics_as_lists(texts: pa.Array) -> pa.ListArray:
    return as_lists(
        compute_text_statistics(texts).ravel(),
        np.arange(len(texts) + 1) * len(STATISTICS),
    )


def _iter_feature_batches(
    batches: Iterator[pa.RecordBatch], feature_map: FourierFeatures
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batches:
        for start in range(0, len(batch), _ROW_BATCH_SIZE):
            rows = batch[start : start + _ROW_BATCH_SIZE]
            yield feature_map(
                from_lists(rows["statistics"])[0].reshape(len(rows), -1)
            ), rows["target"].to_numpy()


def _build_normal_equations(
    examples: DataFrame, feature_map: FourierFeatures, base_rate: float
) -> np.ndarray:
    """Return the Gram matrix of the features, with the right-hand side appended as the last column."""
    num_features = len(feature_map.phases)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((num_features, num_features + 1))
        for features, targets in _iter_feature_batches(batches, feature_map):
            sums += features.T @ np.column_stack([features, targets - base_rate])
        if sums.any():
            cells = as_lists(
                sums.ravel(), np.arange(num_features + 1) * (num_features + 1)
            )
            yield pa.record_batch({"row": np.arange(num_features), "cells": cells})

    def merge_partial_sums(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        total = sum(
            from_lists(batch["cells"])[0].reshape(len(batch), -1).sum(axis=0)
            for batch in batches
        )
        yield pa.record_batch({"row": [key[0].as_py()], "cells": [total]})

    schema = "row long, cells array<double>"
    rows = (
        examples.mapInArrow(sum_partition, schema)
        .groupBy("row")
        .applyInArrow(merge_partial_sums, schema)
    )
    return from_lists(rows.toArrow().sort_by("row")["cells"])[0].reshape(
        num_features, -1
    )


def _fit_calibration(
    examples: DataFrame,
    feature_map: FourierFeatures,
    weights: np.ndarray,
    inverse: np.ndarray,
    base_rate: float,
) -> np.ndarray:
    """Calibrate on leave-one-out scores. Ridge regression gives these in closed form, so no holdout set is needed."""

    def score_leave_one_out(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for features, targets in _iter_feature_batches(batches, feature_map):
            leverage = ((features @ inverse) * features).sum(axis=1)
            scores = (features @ weights - leverage * (targets - base_rate)) / (
                1 - leverage
            )
            yield pa.record_batch(
                {
                    "step": np.rint(scores.clip(-2, 2) / _SCORE_STEP).astype(int),
                    "target": targets,
                }
            )

    binned = examples.mapInArrow(
        score_leave_one_out, "step long, target double"
    ).groupBy("step")
    bins, target_sums, counts = np.array(
        sorted(binned.agg(F.sum("target"), F.count("*")).collect())
    ).T
    return isotonic_fit(bins * _SCORE_STEP, target_sums, counts)
