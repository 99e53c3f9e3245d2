"""Profile transformations. The two published variants differ only in their ``ProfileRules``."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bestiary.functions.metrics import (
    MEASURES,
    Precision,
    ZeroHeight,
    base_stats,
    bmi,
    egg_hatch_time,
    exact_bmi,
)
from bestiary.operators.joins import join_on_key, lookup_join
from bestiary.operators.keys import require_unique
from bestiary.operators.materialize import materialize
from bestiary.operators.ranking import Nulls, with_ordinal_rank, with_shared_rank
from bestiary.operators.shape import project, stack
from bestiary.schemas import REFRESH_SOURCES
from bestiary.sources.tables import conform, read_joinable_parts

# The columns of each metric table when the metrics are built as separate tables.
_METRIC_TABLES = (
    ("type_count",),
    ("base_stats",),
    ("egg_hatch_time",),
    ("bmi", "bmi_rank"),
)


@dataclass(frozen=True)
class ProfileRules:
    """Configuration for building a profile.

    metrics: derived columns appended after the source columns, in order.
    left_out: source columns excluded from the output.
    precision, zero_height: BMI calculation options; see ``functions.metrics.bmi``.
    ties: "ordinal" breaks BMI ties by the source columns, id first; "shared" gives tied rows the same rank.
    null_bmi: how rows with a null BMI are ranked.
    repeated_ids: duplicate id handling. "keep" computes metrics per row and "error" raises. "multiply" joins the
        metrics back on id alone, so an id's k rows fan out to k^4, or k^5 with the type count.
    """

    metrics: tuple[str, ...] = (
        "type_count",
        "base_stats",
        "egg_hatch_time",
        "bmi",
        "bmi_rank",
    )
    left_out: tuple[str, ...] = ()
    precision: Precision = "double"
    zero_height: ZeroHeight = "null"
    ties: Literal["ordinal", "shared"] = "shared"
    null_bmi: Nulls = "first"
    repeated_ids: Literal["keep", "error", "multiply"] = "keep"

    def bmi(self) -> Column:
        return bmi(self.precision, self.zero_height)

    def ranked_value(self) -> Column:
        """Return the ranking key: the exact quotient for finite double-precision BMI, otherwise the published BMI."""
        return (
            exact_bmi()
            if self.precision == "double" and self.zero_height != "infinity"
            else self.bmi()
        )


FRAME_RULES = ProfileRules(
    precision="single", zero_height="infinity", ties="ordinal", null_bmi="unranked"
)
SQL_RULES = ProfileRules(
    metrics=("bmi", "bmi_rank", "egg_hatch_time", "base_stats"),
    left_out=("steel_weakness",),
)


def join_sources(
    sources: Sequence[DataFrame],
    base_filter: Column | None = None,
    columns: Collection[str] | None = None,
) -> DataFrame:
    """Join the base table and the other sources on id.

    ``base_filter`` is a predicate on the base table, and ``columns`` lists the columns to select besides id.
    """
    base, *others = sources
    tables = [base if base_filter is None else base.where(base_filter), *others]
    if columns is not None:
        tables = [
            project(table, ["id", *(name for name in table.columns if name in columns)])
            for table in tables
        ]
    return join_on_key(tables, "id")


def read_joined_sources(
    spark: SparkSession, source: str, base_filter: Column | None = None
) -> DataFrame:
    """Read all columns of the three sources and join them on id. ``base_filter`` is a predicate on the base table."""
    parts = read_joinable_parts(spark, source)
    conform_source = partial(conform, keep_extra=True)
    return stack(
        join_sources(list(map(conform_source, part, REFRESH_SOURCES)), base_filter)
        for part in parts
    )


def in_generation(generation: int) -> Column:
    return F.col("gen") == generation


def count_types(df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Count rows by ``group_cols`` and primary type as ``type_count``, treating null as its own type."""
    return df.groupBy(*group_cols, "type_1").agg(F.count("*").alias("type_count"))


def build_profile(
    df: DataFrame,
    rules: ProfileRules,
    group_cols: Sequence[str] = (),
    type_counts: DataFrame | None = None,
) -> DataFrame:
    """Append the metrics to creature rows, with counts and ranks partitioned by ``group_cols``.

    Ordinal ranking sorts and checkpoints the input. Shared ranking avoids shuffling the input but scans it
    several times, so ``df`` should be stored or materialized in that case. Passing precomputed ``type_counts``
    saves a scan.
    """
    columns = [name for name in df.columns if name not in rules.left_out]
    df, rank_key = project(df, columns), rules.ranked_value()
    if rules.ties == "ordinal":
        tiebreakers = ["id"] if rules.repeated_ids == "error" else columns
        df = profile = with_ordinal_rank(
            df, rank_key, tiebreakers, "bmi_rank", rules.null_bmi, group_cols
        )
    else:
        profile = with_shared_rank(
            df, rank_key, MEASURES, "bmi_rank", rules.null_bmi, group_cols
        )
    if rules.repeated_ids == "error":
        require_unique(df, "id")
    if "type_count" in rules.metrics:
        counts = count_types(df, group_cols) if type_counts is None else type_counts
        profile = lookup_join(profile, counts, [*group_cols, "type_1"])

    row_metrics = {
        "base_stats": base_stats(),
        "egg_hatch_time": egg_hatch_time(),
        "bmi": rules.bmi(),
    }
    profile = project(profile.withColumns(row_metrics), [*columns, *rules.metrics])
    return (
        _rejoin_on_id(profile, columns) if rules.repeated_ids == "multiply" else profile
    )


def _rejoin_on_id(profile: DataFrame, source_columns: Sequence[str]) -> DataFrame:
    profile = materialize(profile)
    metric_groups = [
        [name for name in names if name in profile.columns] for names in _METRIC_TABLES
    ]
    metric_tables = [profile.select("id", *names) for names in metric_groups if names]
    return project(
        join_on_key([project(profile, source_columns), *metric_tables]), profile.columns
    )
