"""Imputing a creature's primary type from its weaknesses and secondary type.

The model has one prototype per type pair: the mode of each weakness column. A creature is assigned
the primary type of the prototype that it matches in the most columns. With 18 types there are at
most 342 prototypes, regardless of catalogue size.
"""

from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bestiary.functions.text import known_type
from bestiary.operators.joins import lookup_join
from bestiary.operators.materialize import materialize
from bestiary.operators.shape import create_literal_df
from bestiary.paths import output_folder
from bestiary.plans.learning.holdout import split_train_holdout
from bestiary.plans.quality.weaknesses import compute_group_modes
from bestiary.schemas import CREATURES, TYPES, WEAKNESSES
from bestiary.sinks.versioned import VersionedTable
from bestiary.sources.tables import read_table

MODEL_TABLE = "type_prototypes"
_NO_TYPE = "none"

WeaknessFactors = list[float | None]


def impute_primary_type(
    spark: SparkSession, source: str, target: str | None = None, retrain: bool = False
) -> DataFrame:
    """Predict the primary type of held-out creatures and of those whose type is missing or invalid.

    A model saved in ``target`` is reused unless ``retrain`` is set.
    """
    features_df = (
        read_table(spark, source, CREATURES)
        .where("id IS NOT NULL")
        .select(
            "id",
            known_type("type_1").alias("known_type"),
            F.coalesce(known_type("type_2"), F.lit(_NO_TYPE)).alias("second_type"),
            F.array(*WEAKNESSES).alias("factors"),
            *WEAKNESSES,
        )
    )
    train_df, holdout_df = split_train_holdout(features_df, "known_type")
    model_table = VersionedTable(output_folder(spark, target) / MODEL_TABLE)
    if retrain or not model_table.exists():
        model_table.replace(fit_prototypes(train_df))
    feature_columns = ["second_type", "factors"]
    holdout_df = materialize(holdout_df.drop(*WEAKNESSES))
    predictions_df = _predict(
        holdout_df.select(*feature_columns).distinct(), model_table.read()
    )
    return lookup_join(holdout_df, predictions_df, feature_columns, "left").select(
        "id", "known_type", "predicted_type"
    )


def fit_prototypes(train_df: DataFrame) -> DataFrame:
    """Return (primary_type, second_type, prototype, training_rows) rows, deriving prototypes for unseen pairs."""
    group_keys = ["known_type", "second_type"]
    modes = (
        compute_group_modes(train_df, group_keys, WEAKNESSES)
        .select(*group_keys, "usual.value", "members")
        .collect()
    )
    learned = {
        (primary, secondary): factors for primary, secondary, factors, _ in modes
    }
    counts = {(primary, secondary): count for primary, secondary, _, count in modes}
    prototypes = [
        (
            primary,
            secondary,
            _resolve_prototype(primary, secondary, learned),
            counts.get((primary, secondary), 0),
        )
        for primary, secondary in product(
            sorted({primary for primary, _ in learned}), (_NO_TYPE, *TYPES)
        )
    ]
    schema = "primary_type string, second_type string, prototype array<double>, training_rows bigint"
    return create_literal_df(train_df.sparkSession, prototypes, schema)


def _resolve_prototype(
    primary: str, secondary: str, learned: dict[tuple[str, str], WeaknessFactors]
) -> WeaknessFactors:
    """Return the pair's learned prototype in either order, falling back to the product of the single-type factors."""
    if prototype := learned.get((primary, secondary)) or learned.get(
        (secondary, primary)
    ):
        return prototype
    primary_factors = learned.get((primary, _NO_TYPE), [None] * len(WEAKNESSES))
    secondary_factors = learned.get((secondary, _NO_TYPE), [1.0] * len(WEAKNESSES))
    return [
        None if None in pair else pair[0] * pair[1]
        for pair in zip(primary_factors, secondary_factors, strict=True)
    ]


def _predict(features_df: DataFrame, prototypes_df: DataFrame) -> DataFrame:
    """Predict each distinct input's primary type from the best-matching prototype with the same secondary type.

    Inputs without a secondary type are compared with all prototypes, since the value may simply be missing.
    """
    candidates_df = prototypes_df.selectExpr(
        "* EXCEPT (second_type)",
        f"explode(array_distinct(array(second_type, '{_NO_TYPE}'))) AS second_type",
    )
    match_count_sql = " + ".join(
        f"if(factors[{i}] = prototype[{i}], 1, 0)" for i in range(len(WEAKNESSES))
    )
    return (
        features_df.join(F.broadcast(candidates_df), "second_type")
        .withColumn("agreement", F.expr(match_count_sql))
        .groupBy(*features_df.columns)
        .agg(
            F.expr(
                "max(struct(agreement, training_rows, primary_type)).primary_type AS predicted_type"
            )
        )
    )
