import math
import random
from collections import Counter
from dataclasses import replace
from functools import partial

import numpy as np
import pytest

from bestiary.llm.frames import store_in
from bestiary.llm.language_model import PitmanYorConfig, fit_bigram_model
from bestiary.llm.perplexity import score_texts
from bestiary.llm.seating import ROOM_SIZE, RestaurantPrior
from bestiary.paths import SharedPath
from tests.llm.corpus import (
    make_documents_df,
    sort_rows,
    lowercase_ascii,
    split_on_whitespace,
    with_clashing_columns,
    with_edge_case_rows,
)

# Use few common words and small buckets so that most words go through the rare-word code path.
SETTINGS = PitmanYorConfig(burn_in=1, samples=2, common_words=8, bucket_tokens=1000)


def generate_markov_text(seed: int, num_words: int) -> str:
    """Generate synthetic text in which each word has three possible successors."""
    rng, state = random.Random(seed), 0
    return " ".join(
        f"W{(state := (3 * state + rng.randrange(3)) % 40)}" for _ in range(num_words)
    )


def tokens(text: str | None) -> list[str | None]:
    return [*split_on_whitespace(lowercase_ascii(text)), None]


ROWS = with_edge_case_rows([generate_markov_text(seed, 50) for seed in range(200)])
TOKEN_COUNTS = Counter(token for _, text in ROWS for token in tokens(text))


@pytest.fixture(scope="module")
def keep(spark, tmp_path_factory):
    return partial(store_in, SharedPath(spark, tmp_path_factory.mktemp("model")))


@pytest.fixture(scope="module")
def model(spark, keep):
    return fit_bigram_model(
        with_clashing_columns(make_documents_df(spark, ROWS), "word", "bucket"),
        keep,
        SETTINGS,
    )


def test_token_counts_and_base_scores_with_edge_case_rows(spark, model):
    scored = score_texts(
        with_clashing_columns(
            make_documents_df(spark, [*ROWS, (7, "unseen w1")]), "score"
        ),
        model,
        passes=2,
    )
    smoothed_total = TOKEN_COUNTS.total() + len(TOKEN_COUNTS) + 1
    expected = [
        (
            doc_id,
            len(counts),
            sum(map(bool, counts)),
            round(sum(math.log10((c + 1) / smoothed_total) for c in counts), 6),
        )
        for doc_id, text in [*ROWS, (7, "unseen w1")]
        if (counts := [TOKEN_COUNTS[token] for token in tokens(text)])
    ]
    scored = scored.collect()
    assert (model.tokens, model.vocabulary_size) == (
        TOKEN_COUNTS.total(),
        len(TOKEN_COUNTS),
    )
    assert sort_rows(
        (*row[:3], round(row.base_score, 6)) for row in scored
    ) == sort_rows(expected)
    assert all(-math.inf < row.score < 0 for row in scored)


def test_held_out_text_scores_above_unigram_baseline_and_shuffled_text(spark, model):
    words = generate_markov_text(1000, 500).split()
    shuffled = random.Random(0).sample(words, len(words))
    scored_df = score_texts(
        make_documents_df(spark, [(0, " ".join(words)), (1, " ".join(shuffled))]), model
    )
    original_row, shuffled_row = sorted(scored_df.collect())
    assert 3 < original_row.perplexity < 5 and shuffled_row.perplexity > 40
    assert original_row.score > original_row.base_score / 2


def test_probabilities_sum_to_one_per_context(spark, keep):
    """Solve for P(end | w) using one equation per w from the two-word texts, then verify with the one-word texts."""
    rng = random.Random(0)
    words = ["a", "b", "c", "d", "unknown"]
    rows = [
        (seed, " ".join(rng.choices(words[:4], [8, 4, 2, 1], k=seed % 7)))
        for seed in range(60)
    ]
    settings = replace(
        SETTINGS,
        contexts=RestaurantPrior(0.5, 1.0),
        parent=RestaurantPrior(0.5, 1.0),
        common_words=2,
    )
    texts = ["", *words, *(f"{first} {second}" for first in words for second in words)]
    model = fit_bigram_model(make_documents_df(spark, rows), keep, settings)
    scored = sorted(
        score_texts(make_documents_df(spark, list(enumerate(texts))), model).collect()
    )
    probs = 10 ** np.array([row.score for row in scored])
    empty_prob = probs[0]
    one_word_probs = probs[1:6]
    two_word_probs = probs[6:].reshape(5, 5)
    inverse_end_probs = np.linalg.lstsq(
        np.eye(5) - two_word_probs / one_word_probs[:, None], np.ones(5)
    )[0]
    assert empty_prob + one_word_probs @ inverse_end_probs == pytest.approx(1, abs=1e-9)


def test_model_is_independent_of_partitioning(spark, spark_at_scale, keep, model):
    repartitioned_model = fit_bigram_model(
        make_documents_df(spark_at_scale, ROWS[::-1], 5), keep, SETTINGS
    )
    expected = score_texts(make_documents_df(spark, ROWS[:1]), model).first().score
    assert score_texts(
        make_documents_df(spark_at_scale, ROWS[:1]), repartitioned_model
    ).first().score == pytest.approx(expected, rel=1e-12)


def test_handles_empty_input(spark, keep, model):
    assert score_texts(make_documents_df(spark, []), model).collect() == []
    untrained_model = fit_bigram_model(
        make_documents_df(spark, []), keep, replace(SETTINGS, burn_in=0, samples=1)
    )
    assert score_texts(
        make_documents_df(spark, [(1, "a b")]), untrained_model
    ).first() == pytest.approx((1, 3, 0, 0, 0, 1))


def test_sampled_table_counts_match_exact_distribution():
    discount, new_table_weight = 0.6, 1.5
    seatings = [((), 1.0)]
    for _ in range(6):
        new_table_seatings = [
            ((*sizes, 1), weight * new_table_weight) for sizes, weight in seatings
        ]
        seatings = new_table_seatings + [
            (
                (*sizes[:table], size + 1, *sizes[table + 1 :]),
                weight * (size - discount),
            )
            for sizes, weight in seatings
            for table, size in enumerate(sizes)
        ]
    expected = np.bincount(
        [len(sizes) for sizes, _ in seatings], [weight for _, weight in seatings]
    )
    samples = RestaurantPrior(discount, 1).draw_tables(
        np.full(10**5, 6), np.full(10**5, new_table_weight), np.random.default_rng(0)
    )
    assert np.bincount(samples) / 10**5 == pytest.approx(
        expected / expected.sum(), abs=0.005
    )


def test_table_count_of_high_frequency_word_matches_sum_over_shards():
    num_shards, rng = 10**7, np.random.default_rng(0)
    sample_tables = partial(RestaurantPrior(0.8, 1).draw_tables, random=rng)
    total_tables = sample_tables(
        np.array([num_shards * ROOM_SIZE - 5]), np.array([num_shards * 20.0])
    )[0]
    assert total_tables / num_shards == pytest.approx(
        sample_tables(np.full(5000, ROOM_SIZE), np.full(5000, 20.0)).mean(), rel=0.02
    )
