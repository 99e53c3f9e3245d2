"""Classifying creatures as legendary based on their stats and size."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bestiary.functions.metrics import (
    base_stats,
    has_positive_measures,
    has_stats_in_range,
)
from bestiary.operators.shape import create_literal_df
from bestiary.paths import output_folder
from bestiary.plans.learning.holdout import split_train_holdout
from bestiary.schemas import CREATURES, STATS
from bestiary.sinks.versioned import VersionedTable
from bestiary.sources.tables import read_table

MODEL_TABLE = "legendary_model"

# Height and weight span several orders of magnitude, so they are log-transformed.
FEATURES = {
    **{stat: stat for stat in STATS},
    "log_height": "ln(height_meters)",
    "log_weight": "ln(weight_kilograms)",
}


def legendary_classifier(
    spark: SparkSession, source: str, target: str | None = None, retrain: bool = False
) -> DataFrame:
    """Score held-out and unlabelled creatures with their probability of being legendary.

    Uses logistic regression. A model saved in ``target`` is reused unless ``retrain`` is set.
    """
    is_valid = F.col("id").isNotNull() & has_stats_in_range() & has_positive_measures()
    train_df, holdout_df = split_train_holdout(
        read_table(spark, source, CREATURES).where(is_valid), "is_legendary"
    )
    model_table = VersionedTable(output_folder(spark, target) / MODEL_TABLE)
    if retrain or not model_table.exists():
        model_table.replace(fit_legendary_model(train_df))

    weights = dict(model_table.read().collect())
    log_odds = sum(
        (F.expr(expr) * weights[name] for name, expr in FEATURES.items()),
        F.lit(weights["intercept"]),
    )
    score = 1 / (1 + F.exp(-log_odds))
    return holdout_df.select(
        "id", "is_legendary", base_stats().alias("base_stats"), score.alias("score")
    )


def fit_legendary_model(train_df: DataFrame) -> DataFrame:
    """Return fitted (term, weight) rows for the intercept and each feature; all zero if the training set is empty."""
    weights = [0.0] * (1 + len(FEATURES))
    if not train_df.isEmpty():
        features = array_to_vector(F.expr(f"array({', '.join(FEATURES.values())})"))
        examples_df = train_df.select(
            features.alias("features"), F.expr("double(is_legendary) AS label")
        )
        # Light regularization keeps the weights finite when the classes are perfectly separable.
        model = LogisticRegression(regParam=1e-4, tol=1e-4).fit(examples_df)
        weights = [model.intercept, *model.coefficients.toArray().tolist()]
    terms = list(zip(["intercept", *FEATURES], weights, strict=True))
    return create_literal_df(train_df.sparkSession, terms, "term string, weight double")
