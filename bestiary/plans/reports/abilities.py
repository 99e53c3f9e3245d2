"""Ability frequency and co-occurrence reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bestiary.functions.metrics import mean, stat_sum
from bestiary.functions.text import parse_list_items
from bestiary.operators.joins import join_on_key, lookup_join
from bestiary.operators.materialize import materialize, materialize_with_size
from bestiary.operators.shape import stack
from bestiary.schemas import BATTLE
from bestiary.sources.tables import read_table


def ability_summary(spark: SparkSession, source: str) -> DataFrame:
    """Report each ability's frequency, its holders' mean base stats and the ability it co-occurs with most.

    Abilities are parsed case-insensitively from the list-like text and counted once per row. ``sole_holders``
    counts the rows that have no other ability.
    """
    df = read_table(spark, source, BATTLE).select(
        "id",
        parse_list_items("abilities").alias("items"),
        stat_sum().alias("base_stats"),
    )
    summary_df = (
        df.select(
            "id",
            "base_stats",
            F.size("items").alias("listed"),
            F.explode_outer("items").alias("ability"),
        )
        .where("ability IS NOT NULL")
        .groupBy("ability")
        .agg(
            F.count("*").alias("holders"),
            F.count_distinct("id").alias("holder_ids"),
            F.count_if(F.col("listed") == 1).alias("sole_holders"),
            mean(F.sum("base_stats"), F.count("base_stats")).alias("mean_base_stats"),
        )
    )
    return summary_df.join(_find_top_partners(df), "ability", "left")


def _find_top_partners(df: DataFrame) -> DataFrame:
    """Return the exact ``top_partner`` of each ability that has one, breaking ties in code point order.

    Identical lists are pre-aggregated, and pairs are generated only for abilities that occur in several distinct
    lists. Any other pair co-occurs in a single list, whose first other item ranks at least as high, so that one
    candidate is enough. Abilities that occur in exactly the same lists have the same co-occurrence counts, so only
    the first is paired, as their representative. The cost of long lists is therefore linear in their length,
    whether or not they share items.
    """
    list_counts = df.groupBy("items").agg(F.count("*").alias("together"))
    exploded_df = materialize(
        list_counts.selectExpr("*", "monotonically_increasing_id() AS list_id")
        .where("size(items) > 1")
        .selectExpr(
            "list_id",
            "together",
            "items[0] AS first",
            "items[1] AS second",
            "explode(items) AS ability",
        )
        .selectExpr(
            "list_id",
            "together",
            "ability",
            "if(ability = first, second, first) AS partner",
        )
    )
    # Fingerprint the set of lists that contain each ability with two hashes.
    set_hashes = [
        F.expr(f"bit_xor(xxhash64({seed}, list_id)) AS set_{seed}") for seed in (1, 2)
    ]
    recurring_df = exploded_df.groupBy("ability").agg(
        F.count("*").alias("lists"), F.sum("together").alias("together"), *set_hashes
    )
    recurring_df = materialize(recurring_df.where("lists > 1"))
    representatives = materialize_with_size(
        recurring_df.groupBy("set_1", "set_2").agg(F.min("ability").alias("first"))
    )
    equivalent_df = lookup_join(
        recurring_df, representatives, ["set_1", "set_2"]
    ).where("ability != first")

    pairable_df = lookup_join(
        exploded_df,
        representatives.select(F.col("first").alias("ability")),
        ["ability"],
        "semi",
    ).drop("partner")
    pairs = join_on_key(
        [pairable_df, pairable_df.selectExpr("list_id", "ability AS partner")],
        "list_id",
    )
    pairs = (
        pairs.where("ability != partner")
        .groupBy("ability", "partner")
        .agg(F.sum("together").alias("together"))
    )
    best_partners = materialize_with_size(
        _select_best_partners(pairs).withColumnRenamed("ability", "first")
    )
    candidates = [
        exploded_df.drop("list_id"),
        best_partners.rows.withColumnRenamed("first", "ability"),
        lookup_join(
            equivalent_df.select("ability", "first"), best_partners, ["first"]
        ).drop("first"),
        equivalent_df.selectExpr(
            "stack(2, ability, first, first, ability) AS (ability, partner)", "together"
        ),
    ]
    return _select_best_partners(stack(candidates)).selectExpr(
        "ability", "partner AS top_partner"
    )


def _select_best_partners(candidates: DataFrame) -> DataFrame:
    aggregations = [
        F.expr("min_by(partner, struct(-together, partner)) AS partner"),
        F.max("together").alias("together"),
    ]
    return candidates.groupBy("ability").agg(*aggregations)
