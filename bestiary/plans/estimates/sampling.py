"""Sampling the source tables to build a small development dataset."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bestiary.operators.joins import lookup_join
from bestiary.operators.keys import count_per_key
from bestiary.operators.materialize import Measured, materialize_with_size
from bestiary.operators.ordered import with_row_number
from bestiary.paths import output_folder
from bestiary.schemas import REFRESH_SOURCES
from bestiary.session import run_concurrently
from bestiary.sinks.versioned import VersionedTable
from bestiary.sources.tables import read_refresh_sources


def sample_sources_by_id(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    percent: int = 10,
    seed: int = 0,
) -> DataFrame:
    """Write a stratified sample of exactly ``percent`` of each generation's ids, rounded up.

    All rows of a sampled id are copied, so the tables still join. The ids with the lowest hashes are selected, so
    the sample is deterministic for a given ``seed``. Returns each sampled id with its lowest generation and its
    row counts in the three output tables.
    """
    source_dfs = read_refresh_sources(spark, source)
    normalized_hash = F.xxhash64(F.lit(seed), "id") / 2.0**64 + 0.5
    ids_df = (
        source_dfs[0]
        .where("id IS NOT NULL")
        .groupBy("id")
        .agg(F.min("gen").alias("gen"))
    )
    ranked_df = with_row_number(
        ids_df.withColumn("lot", normalized_hash), ["gen", "lot", "id"], "position"
    )
    generations_df = ranked_df.groupBy("gen").agg(
        F.min("position").alias("first"), F.count("*").alias("candidates")
    )
    sampled_ids = materialize_with_size(
        lookup_join(ranked_df, generations_df, ["gen"])
        .where(
            (F.col("position") - F.col("first")) * 100 < F.col("candidates") * percent
        )
        .select("id", "gen")
    )

    folder = output_folder(spark, target)
    sampled_dfs = _select_sampled_rows(
        sampled_ids.select("id"),
        source_dfs,
        is_likely=normalized_hash < 1.1 * percent / 100,
    )
    writes = [
        partial(VersionedTable(folder / table.name).replace, df)
        for table, df in zip(REFRESH_SOURCES, sampled_dfs, strict=True)
    ]
    output_dfs = dict(
        zip(
            ("base_rows", "battle_rows", "repro_rows"),
            run_concurrently(spark, *writes),
            strict=True,
        )
    )
    return sampled_ids.rows.join(count_per_key(output_dfs, "id"), "id")


def _select_sampled_rows(
    ids: Measured, source_dfs: list[DataFrame], is_likely: Column
) -> list[DataFrame]:
    """Filter each source to the sampled ids.

    If there are too many ids to broadcast, only rows passing the ``is_likely`` hash prefilter are shuffled. The few
    sampled ids that fail it come from small generations and are joined separately.
    """
    if ids.is_small:
        return [lookup_join(df, ids, ["id"], "semi") for df in source_dfs]
    outlier_ids = ids.where(~is_likely)
    return [
        lookup_join(df.where(is_likely), ids, ["id"], "semi").unionByName(
            lookup_join(df, outlier_ids, ["id"], "semi")
        )
        for df in source_dfs
    ]
