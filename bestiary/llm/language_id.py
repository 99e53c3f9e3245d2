"""Language identification with a byte-level network, trained on a bounded sample and applied to full texts."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bestiary.llm.byte_network import ByteNetwork, extract_windows
from bestiary.llm.frames import with_struct_fields
from bestiary.llm.ragged import (
    to_contiguous,
    from_binary,
    concat_ranges,
    as_struct,
    run_offsets,
)
from bestiary.llm.tasks import make_text_udf
from bestiary.operators.joins import lookup_join
from bestiary.operators.materialize import materialize, materialize_with_size

UNDETERMINED = "und"

_EXCERPT_BYTES = 1024
_BATCH_WINDOWS = 64


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    network: ByteNetwork
    window_bytes: int

    def identify(self, texts: pa.Array) -> pa.StructArray:
        """Classify every window of each text and average the probabilities, weighted by window length in bytes."""
        data, offsets = from_binary(texts)
        sizes = np.diff(offsets)
        counts = -(-sizes // self.window_bytes)
        text_idx = np.repeat(np.arange(len(texts)), counts)
        starts = concat_ranges(0 * counts, counts) * self.window_bytes
        lengths = np.minimum(sizes[text_idx] - starts, self.window_bytes)
        probs = self.network.probabilities(
            extract_windows(
                data, offsets[text_idx] + starts, lengths, self.window_bytes
            )
        )
        scores = np.array(
            [np.bincount(text_idx, prob * lengths, len(texts)) for prob in probs.T]
        ) / sizes.clip(min=1)
        predictions = pa.array(self.languages).take(scores.argmax(axis=0))
        return as_struct(lang_pred=predictions, score=scores.max(axis=0).clip(0, 1))


def fit_language_model(
    docs: DataFrame,
    sample_size: int = 8000,
    window_bytes: int = 128,
    steps: int = 600,
    seed: int = 0,
) -> LanguageModel | None:
    """Train a model to predict ``lang`` from ``text``. Return None if no labelled document contains a letter.

    Training uses one 1 KiB excerpt, at a hash-based offset, from each of at most ``sample_size`` distinct
    documents. The sample and the batches are balanced across languages, regardless of class imbalance in the corpus.
    """
    labelled = docs.select("lang", "text").where("lang IS NOT NULL")
    lang_counts = materialize_with_size(labelled.groupBy("lang").count())
    text_hash = F.pmod(F.xxhash64("text", F.lit(seed)), F.lit(1 << 48))
    max_offset = F.greatest(F.octet_length("text") - _EXCERPT_BYTES, F.lit(0))
    excerpt = (
        F.col("text")
        .cast("binary")
        .substr(F.pmod(text_hash, max_offset + 1) + 1, F.lit(_EXCERPT_BYTES))
    )
    candidates = materialize(
        lookup_join(labelled, lang_counts, ["lang"])
        .withColumn("turn", text_hash / (1 << 48) * F.col("count"))
        .where((F.col("turn") * lang_counts.count < sample_size) & _has_letter())
        .select("lang", "turn", excerpt.alias("excerpt"))
        .distinct()
    )
    sample = (
        candidates.orderBy("turn", "lang").limit(sample_size).toArrow().sort_by("lang")
    )
    if not len(sample):
        return None

    languages, (data, offsets) = to_contiguous(
        sample["lang"]
    ).dictionary_encode(), from_binary(sample["excerpt"])
    class_offsets = run_offsets(languages.indices.to_numpy())
    rng = np.random.default_rng(seed)

    def sample_batch() -> tuple[np.ndarray, np.ndarray]:
        """Sample a training batch. Half of the windows are truncated to mimic the final window of a text."""
        classes = rng.integers(len(class_offsets) - 1, size=_BATCH_WINDOWS)
        excerpt_idx = rng.integers(class_offsets[classes], class_offsets[classes + 1])
        target_lengths = rng.integers(4, 2 * window_bytes, _BATCH_WINDOWS).clip(
            max=window_bytes
        )
        lengths = np.minimum(
            target_lengths, offsets[excerpt_idx + 1] - offsets[excerpt_idx]
        )
        starts = rng.integers(
            offsets[excerpt_idx], offsets[excerpt_idx + 1] - lengths + 1
        )
        return extract_windows(data, starts, lengths, window_bytes), classes

    network = ByteNetwork(len(class_offsets) - 1, rng)
    network.train(sample_batch, steps)
    return LanguageModel(languages.dictionary.to_pylist(), network, window_bytes)


def identify_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Add ``lang_pred`` and its probability ``score``, replacing any columns with those names.

    Predictions use the full text and no other column. A text that is null or has no letters gets "und" with a score
    of 0, as does every text if ``model`` is None. Ties resolve to the language that sorts first. Every row is
    classified, including duplicates, without a shuffle. Empty input gives empty output.
    """
    result = F.struct(F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    if model:
        identify_udf = make_text_udf(
            model.identify, "struct<lang_pred: string, score: double>", 1 << 20
        )
        result = F.when(_has_letter(), identify_udf("text")).otherwise(result)
    return with_struct_fields(docs, result)


def _has_letter() -> Column:
    return F.col("text").rlike(r"\p{L}")
