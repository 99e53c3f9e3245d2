from decimal import Decimal
from random import Random

import numpy as np
import pytest

from bestiary.plans.learning import legendary, primary_type
from bestiary.plans.learning import archetypes
from bestiary.plans.learning.anomalies import suspicious_entry_scores
from bestiary.plans.learning.archetypes import (
    CENTROIDS_TABLE,
    SHARE_COLUMNS,
    stat_archetype_clusters,
)
from bestiary.plans.learning.legendary import legendary_classifier
from bestiary.plans.learning.primary_type import impute_primary_type
from bestiary.plans.learning.similarity import similar_creatures
from bestiary.plans.learning.weights import FITS_TABLE, impute_missing_weight
from bestiary.schemas import (
    BATTLE,
    CREATURES,
    STATS,
    TYPES,
    WEAKNESS_FACTORS,
    WEAKNESSES,
)
from bestiary.sinks.versioned import VersionedTable
from tests.builders import add_file, make_creature, make_sized_creature
from tests.comparison import assert_same_rows, rows_of, run_sql, stored

PLAUSIBLE_STATS = "COLUMNS('hp|attack|defense|speed') BETWEEN 1 AND 255"


def generate_population(count):
    """Generate creatures with weaknesses determined by their types and higher average stats for legendaries."""
    rng, rows = Random(count), []
    for id in range(count):
        types, is_legendary = rng.sample(TYPES, rng.choice([1, 2])), rng.random() < 0.15
        factors = np.prod(
            [
                Random(name).choices(WEAKNESS_FACTORS[2:5], k=len(WEAKNESSES))
                for name in types
            ],
            axis=0,
        )
        values = {
            **{stat: rng.randint(20, 120) + 35 * is_legendary for stat in STATS},
            **dict(zip(("type_1", "type_2"), map(str.title, types))),
            **dict(zip(WEAKNESSES, factors.tolist())),
        }
        rows.append(make_creature(id, is_legendary=is_legendary, **values))
    return rows


def area_under_curve(scores, labels):
    differences = scores[labels][:, None] - scores[~labels]
    return np.mean((differences > 0) + 0.5 * (differences == 0))


def best_kmeans_error(points):
    errors = []
    for seed in range(10):
        centroids = np.random.default_rng(seed).choice(
            np.unique(points, axis=0), 6, replace=False
        )
        for _ in range(30):
            squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            assignments = squared_distances.argmin(axis=1)
            centroids = np.array(
                [
                    points[assignments == cluster].mean(axis=0)
                    for cluster in np.unique(assignments)
                ]
            )
        errors.append(squared_distances.min(axis=1).sum())
    return min(errors)


@pytest.mark.parametrize(
    "job",
    [
        similar_creatures,
        stat_archetype_clusters,
        legendary_classifier,
        impute_primary_type,
        suspicious_entry_scores,
    ],
)
def test_empty_source_returns_empty_result(spark, empty_source, job):
    assert job(spark, empty_source).collect() == []


def test_similar_creatures_match_brute_force_nearest_neighbours(any_spark, odd_source):
    brute_force_sql = f"""
        WITH points AS (
            SELECT id, min([{", ".join(STATS)}]) AS point FROM raw_battle WHERE id IS NOT NULL AND {PLAUSIBLE_STATS}
            GROUP BY id HAVING count(DISTINCT [{", ".join(STATS)}]) = 1)
        SELECT id, row_number() OVER (PARTITION BY id ORDER BY distance, neighbour_id)::INT AS place, * EXCLUDE (id)
        FROM (
            SELECT own.id, other.id AS neighbour_id, list_distance(own.point::DOUBLE[], other.point) AS distance
            FROM points AS own JOIN points AS other ON own.id != other.id)
        QUALIFY place <= 5"""
    assert_same_rows(
        similar_creatures(any_spark, odd_source), run_sql(brute_force_sql, odd_source)
    )


@pytest.mark.parametrize("tables", ["odd", "given"])
def test_clustering_converges_with_error_close_to_best_of_ten_kmeans_runs(
    spark, odd_source, data_dir, target, tables
):
    source = odd_source if tables == "odd" else str(data_dir / "sf0.01")
    result_df = stat_archetype_clusters(spark, source, target.uri)
    valid_rows = run_sql(
        f"SELECT id, {', '.join(STATS)} FROM raw_battle WHERE {PLAUSIBLE_STATS}", source
    )
    assert_same_rows(result_df.select("id", *STATS), valid_rows)

    result_pdf = result_df.drop("id").toPandas()
    points = result_pdf[list(STATS)].div(result_pdf["base_stats"], axis=0).to_numpy()
    assignments = result_pdf["cluster_no"].to_numpy()
    centroids = np.array(
        [points[assignments == cluster].mean(axis=0) for cluster in range(6)]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert result_pdf["distance"].to_numpy() == pytest.approx(
        distances[np.arange(len(result_pdf)), assignments], abs=1e-12
    )
    assert np.mean(distances.argmin(axis=1) == assignments) >= 0.99
    assert (result_pdf["distance"] ** 2).sum() <= 1.1 * best_kmeans_error(points)
    summary = np.array(
        rows_of(
            stored(target, CENTROIDS_TABLE), "cluster_no", "creatures", *SHARE_COLUMNS
        )
    )
    assert summary[:, 1:] == pytest.approx(
        np.column_stack([np.bincount(assignments), centroids])
    )


def test_clustering_is_independent_of_row_order(spark, spark_at_scale, inbox):
    rows = generate_population(3000)
    source = add_file(inbox / "forwards", BATTLE, rows)
    reversed_source = add_file(inbox / "backwards", BATTLE, rows[::-1])
    assert_same_rows(
        stat_archetype_clusters(spark, source),
        stat_archetype_clusters(spark_at_scale, reversed_source),
    )


def test_clustering_reseeds_empty_clusters_and_raises_if_not_converged(
    spark, inbox, monkeypatch
):
    source = add_file(inbox, BATTLE, generate_population(150))
    monkeypatch.setattr(
        archetypes, "_starting_centres", lambda *_: np.arange(36.0).reshape(6, 6)
    )
    assert set(rows_of(stat_archetype_clusters(spark, source), "cluster_no")) == set(
        zip(range(6))
    )
    monkeypatch.setattr(archetypes, "_MOST_PASSES", 1)
    with pytest.raises(RuntimeError, match="not settled"):
        stat_archetype_clusters(spark, source)


def test_distinct_points_get_separate_clusters_when_fewer_than_k(spark, inbox):
    rows = [
        make_creature(1),
        make_creature(2, **dict.fromkeys(STATS, 7)),
        make_creature(3, hp=200),
    ]
    cluster_by_id = dict(
        rows_of(
            stat_archetype_clusters(spark, add_file(inbox, BATTLE, rows)),
            "id",
            "cluster_no",
        )
    )
    assert cluster_by_id[1] == cluster_by_id[2] != cluster_by_id[3]


@pytest.mark.parametrize("tables", ["built", "given"])
def test_legendary_scores_separate_classes_and_are_calibrated(
    spark, inbox, data_dir, tables
):
    source = (
        add_file(inbox, CREATURES, generate_population(3000))
        if tables == "built"
        else str(data_dir / "sf0.1")
    )
    holdout_pdf = legendary_classifier(spark, source).dropna().toPandas()
    labels, scores, base_stats = (
        holdout_pdf[name].to_numpy() for name in ("is_legendary", "score", "base_stats")
    )
    assert (
        area_under_curve(scores, labels) >= area_under_curve(base_stats, labels) - 0.01
    )
    assert scores.mean() == pytest.approx(labels.mean(), abs=0.03)


def test_classifier_scores_all_eligible_edge_case_rows(spark, odd_source):
    eligible_sql = f"""SELECT id, is_legendary FROM raw_creatures WHERE id IS NOT NULL AND {PLAUSIBLE_STATS}
        AND height_meters > 0 AND weight_kilograms > 0 AND (id % 5 = 0 OR is_legendary IS NULL)"""
    scored_df = legendary_classifier(spark, odd_source).where("score BETWEEN 0 AND 1")
    assert_same_rows(
        scored_df.select("id", "is_legendary"), run_sql(eligible_sql, odd_source)
    )


@pytest.mark.parametrize(
    ("label", "asked", "score"),
    [(False, [5], 0.0), (True, [5], 1.0), (None, range(1, 8), 0.5)],
)
def test_classifier_handles_single_class_or_unlabelled_data(
    spark, inbox, label, asked, score
):
    source = add_file(
        inbox,
        CREATURES,
        [make_creature(id, hp=id, is_legendary=label) for id in range(1, 8)],
    )
    assert rows_of(legendary_classifier(spark, source), "id", "score") == [
        (id, score) for id in asked
    ]


@pytest.mark.parametrize("tables", ["built", "given"])
def test_primary_type_imputation_is_accurate_on_holdout_set(
    spark, inbox, data_dir, tables
):
    source = (
        add_file(inbox, CREATURES, generate_population(1000))
        if tables == "built"
        else str(data_dir / "sf0.01")
    )
    (accuracy,) = (
        impute_primary_type(spark, source)
        .selectExpr("avg(int(known_type = predicted_type))")
        .first()
    )
    assert accuracy > 0.95


def test_primary_type_is_predicted_for_all_eligible_edge_case_rows(
    any_spark, odd_source
):
    eligible_sql = f"""SELECT id, if(lower(trim(type_1, ' ')) IN {TYPES}, lower(trim(type_1)), NULL) AS known_type
        FROM raw_creatures WHERE id IS NOT NULL AND (id % 5 = 0 OR known_type IS NULL)"""
    predictions_df = impute_primary_type(any_spark, odd_source).where(
        f"predicted_type IN {TYPES}"
    )
    assert_same_rows(
        predictions_df.select("id", "known_type"), run_sql(eligible_sql, odd_source)
    )


@pytest.mark.parametrize(
    ("job", "model", "answer", "false_label"),
    [
        (legendary_classifier, legendary.MODEL_TABLE, "score", {"is_legendary": True}),
        (
            impute_primary_type,
            primary_type.MODEL_TABLE,
            "predicted_type",
            {"type_1": "Ice"},
        ),
    ],
)
def test_model_ignores_holdout_labels_and_is_reused(
    spark, inbox, target, job, model, answer, false_label
):
    rows = generate_population(500)
    predictions_df = job(spark, add_file(inbox, CREATURES, rows), target.uri).select(
        "id", answer
    )
    holdout_only_source = add_file(inbox / "held out", CREATURES, rows[::5])
    assert_same_rows(
        job(spark, holdout_only_source, target.uri).select("id", answer), predictions_df
    )

    mislabelled_source = add_file(
        inbox / "falsified",
        CREATURES,
        [row if row["id"] % 5 else row | false_label for row in rows],
    )
    assert_same_rows(
        job(spark, mislabelled_source, target.uri, retrain=True).select("id", answer),
        predictions_df,
    )
    assert VersionedTable(target / model).current().number == 2


def test_weight_imputation_recovers_and_stores_power_law_fit(spark, inbox, target):
    rows = [
        make_sized_creature(id, f"{3 * id**2}.0", f"{id}.00") for id in range(1, 31)
    ] + [make_sized_creature(99, None, "0.50")]
    estimates_df = impute_missing_weight(
        spark, add_file(inbox, CREATURES, rows), target.uri
    )
    assert rows_of(estimates_df) == [
        (99, "Water", Decimal("0.50"), "type", pytest.approx(0.75), pytest.approx(3))
    ]
    fits = rows_of(stored(target, FITS_TABLE), "fit_used", "training_rows", "slope")
    assert fits == [("overall", 30, pytest.approx(2)), ("type", 30, pytest.approx(2))]


def test_injected_anomalies_rank_near_top_with_anomalous_feature(spark, inbox):
    rows = generate_population(6000)
    single_type_rows = [row for row in rows if row["type_2"] is None]
    anomalies = {
        "speed": 0,
        "gen": 77,
        "name": "x" * 9000,
        "fire_weakness": 64.0,
        "gender_male_ratio": -5.0,
    }
    for row, (name, value) in zip(single_type_rows, anomalies.items()):
        row[name] = value
    top_ranked_df = suspicious_entry_scores(
        spark, add_file(inbox, CREATURES, rows)
    ).where("review_rank <= 60")
    assert set(rows_of(top_ranked_df, "id", "oddest_trait")) >= {
        (row["id"], name) for row, name in zip(single_type_rows, anomalies)
    }


def test_all_edge_case_rows_get_deterministic_anomaly_scores_and_ranks(
    spark, spark_at_scale, odd_source
):
    scores_df = suspicious_entry_scores(spark, odd_source)
    assert_same_rows(
        scores_df.select("id", "name"),
        run_sql("SELECT id, name FROM raw_creatures", odd_source),
    )
    ranks, ranked_scores = zip(*rows_of(scores_df, "review_rank", "score"))
    assert ranks == tuple(range(1, len(ranks) + 1))
    assert list(ranked_scores) == sorted(ranked_scores, reverse=True)
    assert_same_rows(suspicious_entry_scores(spark_at_scale, odd_source), scores_df)
