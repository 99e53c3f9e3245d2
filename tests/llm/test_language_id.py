import random

import numpy as np
import pytest

from bestiary.llm.byte_network import ByteNetwork
from bestiary.llm.language_id import fit_language_model, identify_languages
from bestiary.operators.shape import create_literal_df
from tests.llm.corpus import (
    make_documents_df,
    with_clashing_columns,
    with_edge_case_rows,
)

# Synthetic languages. The first two share an alphabet and differ only in letter order.
SYLLABLES = {
    "aa": ["ka", "lo", "mi"],
    "bb": ["ak", "ol", "im"],
    "cc": ["жа", "ло", "語"],
}


def generate_language_text(language: str, seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


@pytest.fixture(scope="module")
def model(spark):
    class_sizes = {"aa": 2000, "bb": 30, "cc": 5}
    rows = [
        (language, generate_language_text(language, seed, 40))
        for language, size in class_sizes.items()
        for seed in range(size)
    ]
    rows += [(None, "no language"), ("dd", None), ("dd", "123")] + [rows[0]] * 500
    return fit_language_model(
        create_literal_df(spark, rows, "lang string, text string"),
        sample_size=200,
        steps=150,
    )


def test_classifies_held_out_texts_in_common_and_rare_languages(spark, model):
    assert model.languages == ["aa", "bb", "cc"]
    rows = [
        (language, generate_language_text(language, seed, 6))
        for language in SYLLABLES
        for seed in range(5000, 5050)
    ]
    predictions = identify_languages(
        create_literal_df(spark, rows, "lang string, text string"), model
    ).collect()
    assert all(row.lang_pred == row.lang and row.score > 0.5 for row in predictions)


def test_prediction_aggregates_over_entire_text(spark, model):
    text = f"{generate_language_text('aa', 1, 4000)} {generate_language_text('bb', 2, 16_000)}"
    prediction = identify_languages(
        make_documents_df(spark, [(1, text)]), model
    ).first()
    assert (prediction.lang_pred, prediction.score) == (
        "bb",
        pytest.approx(0.8, abs=0.03),
    )


def test_texts_without_letters_are_undetermined(spark, model):
    rows = with_edge_case_rows(["🙂 ²", "é"])
    predictions = identify_languages(
        with_clashing_columns(make_documents_df(spark, rows), "score", "lang_pred"),
        model,
    ).collect()
    assert len(predictions) == len(rows)
    for row in predictions:
        assert (row.lang_pred != "und") == any(
            map(str.isalpha, row.text or "")
        ) and 0 <= row.score <= 1


def test_empty_tables(spark, model):
    assert identify_languages(make_documents_df(spark, []), model).collect() == []
    untrained_model = fit_language_model(
        create_literal_df(spark, [], "lang string, text string")
    )
    assert identify_languages(
        make_documents_df(spark, [(1, "a")]), untrained_model
    ).first() == (1, "a", "und", 0)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteNetwork(3, rng)
    windows = rng.integers(97, 103, (5, 12))
    labels = np.arange(5) % 3
    network.parameters = {
        name: values.astype(np.float64) for name, values in network.parameters.items()
    }

    def compute_loss() -> float:
        return -np.log(network.probabilities(windows)[np.arange(5), labels]).mean()

    for name, gradient in network.gradients(windows, labels).items():
        loss_before = compute_loss()
        perturbation = 1e-7 * rng.normal(size=gradient.shape) * (gradient != 0)
        network.parameters[name] += perturbation
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )
