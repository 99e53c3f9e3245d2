import numpy as np
import pyarrow as pa
import pytest

from bestiary.llm.quality import (
    FourierFeatures,
    fit_quality_model,
    isotonic_fit,
    score_quality,
)
from bestiary.llm.text_statistics import STATISTICS, compute_text_statistics
from bestiary.operators.shape import create_literal_df
from tests.llm.corpus import (
    make_documents_df,
    generate_text,
    with_clashing_columns,
    with_edge_case_rows,
)


def generate_mixed_quality_text(seed: int) -> str:
    """Generate clean text, corrupting it in one of three ways for every third seed."""
    text = generate_text(seed, 40 + seed % 90)
    corrupted = [
        text.upper().replace(" ", "!! "),
        text.replace(" ", "### "),
        text[:40] * 20,
    ]
    return text if seed % 3 else corrupted[seed // 3 % 3]


def make_labels_df(spark, rows):
    return create_literal_df(spark, rows, "doc_id long, quality int")


def test_classifies_held_out_documents_correctly(any_spark):
    rows = with_edge_case_rows([generate_mixed_quality_text(n) for n in range(400)])
    docs_df = with_clashing_columns(
        make_documents_df(any_spark, rows), "score", "target"
    )
    labels = [(n, int(n % 3 > 0)) for n in range(1, 300)] + [
        (1, 1),
        (2, None),
        (None, 0),
        (4, 7),
        (9999, 0),
    ]
    scored = score_quality(
        docs_df, fit_quality_model(docs_df, make_labels_df(any_spark, labels))
    ).collect()
    assert len(scored) == docs_df.count()
    assert all(
        row.predicted == (row.doc_id % 3 > 0)
        for row in scored
        if row.doc_id in range(300, 400)
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in scored
    )
    assert len({round(row.score, 9) for row in scored if not row.text}) == 1


def test_distributed_fit_matches_closed_form_ridge_solution(spark):
    texts = [generate_mixed_quality_text(n) for n in range(90)]
    targets = np.arange(90) % 2
    labels_df = make_labels_df(spark, list(enumerate(targets.tolist())))
    model = fit_quality_model(
        make_documents_df(spark, list(enumerate(texts)), 7),
        labels_df,
        features=32,
        ridge=0.5,
    )
    features = model.features(compute_text_statistics(pa.array(texts)))
    residual = (
        features.T @ (features @ model.weights - (targets - 0.5)) + 0.5 * model.weights
    )
    assert residual == pytest.approx(0, abs=1e-9)


def test_scores_are_calibrated_under_noisy_labels(spark):
    docs_df = make_documents_df(
        spark, [(n, generate_mixed_quality_text(n)) for n in range(3000)]
    )
    rng = np.random.default_rng(0)
    noisy_labels = [
        (n, int(rng.random() < (0.8 if n % 3 else 0.3))) for n in range(2400)
    ]
    scored_df = score_quality(
        docs_df, fit_quality_model(docs_df, make_labels_df(spark, noisy_labels))
    ).where("doc_id >= 2400")
    mean_scores = dict(
        scored_df.groupBy(scored_df.doc_id % 3 > 0).avg("score").collect()
    )
    assert mean_scores == pytest.approx({True: 0.8, False: 0.3}, abs=0.05)


def test_fourier_features_approximate_the_gaussian_kernel():
    points = np.random.default_rng(0).normal(size=(20, 3))
    features = FourierFeatures.draw(np.full(3, 2.0), 20_000, seed=1)(points)
    assert features @ features.T == pytest.approx(
        np.exp(-((points[:, None] - points) ** 2).sum(axis=2) / 8), abs=0.03
    )


def test_isotonic_regression_pools_adjacent_violators():
    fitted = isotonic_fit(
        np.array([0.0, 1, 2, 3]), np.array([0.0, 3, 0, 1]), np.array([1.0, 3, 1, 1])
    )
    assert fitted.tolist() == [[0, 1.25, 3], [0, 0.75, 1]]


def test_computes_statistics_for_short_text():
    stats = dict(
        zip(
            STATISTICS,
            compute_text_statistics(pa.array([None, "ab ab.\nab ab.\nC#"]))[1],
            strict=True,
        )
    )
    expected_ratios = {
        "symbols": 1 / 16,
        "repeated_words": 2 / 5,
        "repeated_lines": 1 / 3,
        "unfinished_lines": 1 / 3,
    }
    assert {name: stats[name] ** 2 for name in expected_ratios} == pytest.approx(
        expected_ratios
    )


@pytest.mark.parametrize(
    ("known", "score"), [([], 0.5), ([(1, 0)], 0), ([(1, 1), (2, 1)], 1)]
)
def test_handles_insufficient_labels_and_empty_input(spark, known, score):
    docs_df = make_documents_df(spark, [(1, "a"), (2, None), (3, "b c")])
    model = fit_quality_model(docs_df, make_labels_df(spark, known))
    assert [row.score for row in score_quality(docs_df, model).collect()] == [score] * 3
    assert score_quality(make_documents_df(spark, []), model).collect() == []
