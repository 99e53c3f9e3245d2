"""Histogram-based anomaly scoring for catalogue entries.

Every column, and some relationships between columns, is encoded as a numeric feature (a trait) and binned on a log
scale. The model is one histogram per trait, optionally conditioned on a context: for example, a weakness is compared
among creatures with the same type pair. A trait's surprise is ln(largest bin count / count of its own bin).
An entry's score is the L2 norm of these values, so one extreme outlier outweighs many mild ones.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bestiary.functions.metrics import bmi_sql
from bestiary.functions.sql import sql_array
from bestiary.operators.joins import lookup_join
from bestiary.operators.ranking import with_ordinal_rank
from bestiary.paths import output_folder
from bestiary.plans.quality.units import DUAL_UNIT_MEASURES
from bestiary.schemas import CREATURES, STATS, TYPES, WEAKNESSES
from bestiary.sinks.versioned import VersionedTable
from bestiary.sources.tables import read_table

MODEL_TABLE = "trait_histograms"

# Bins per factor of e. The finest scale gives each small integer its own bin.
COARSE, FINE, EXACT = 2, 10, 200


class Trait(NamedTuple):
    """A feature to score. ``value`` is a numeric SQL expression, and ``context`` names its comparison group."""

    name: str
    value: str
    scale: int = COARSE
    context: str = "all"


def _type_index_sql(column: str) -> str:
    return f"find_in_set({column}, '{','.join(name.title() for name in TYPES)}')"


def _text_shape_sql(column: str) -> str:
    """Build SQL encoding a string's log length, a flag for padding, backslashes or non-ASCII, and a list flag."""
    is_dirty = rf"{column} != trim({column}) OR contains({column}, '\\') OR length({column}) < octet_length({column})"
    return f"4 * rint(log1p(octet_length({column}))) + 2 * int({is_dirty}) + int({column} LIKE '[%]')"


_SIZE_COLUMNS = ("height_inches", "height_meters", "weight_pounds", "weight_kilograms")

CONTEXTS = {
    "all": "0",
    "type_pair": f"32 * nvl({_type_index_sql('type_1')}, 31) + nvl({_type_index_sql('type_2')}, 31)",
    "rarity": "nvl(int(is_legendary), 2)",
}
TRAITS = (
    Trait("id", "id >= 0"),
    *(
        Trait(name, _text_shape_sql(name), EXACT)
        for name in ("name", "classification_info", "forms", "abilities")
    ),
    *(
        Trait(name, name)
        for name in (*_SIZE_COLUMNS, "capturing_rate", "egg_steps", "egg_cycles")
    ),
    *(Trait(name, name, COARSE, "rarity") for name in STATS),
    *(
        Trait(name, name, FINE)
        for name in ("gen", "gender_male_ratio", "is_legendary", "is_mythical")
    ),
    *(Trait(name, _type_index_sql(name), EXACT) for name in ("type_1", "type_2")),
    *(Trait(name, name, FINE, "type_pair") for name in WEAKNESSES),
    *(
        Trait(f"{measure.name}_units", measure.agrees_sql(measure.metric))
        for measure in DUAL_UNIT_MEASURES
    ),
    Trait("bmi", bmi_sql()),
    Trait("steps_per_cycle", "try_divide(egg_steps, egg_cycles)"),
    Trait("base_stats", f"0D + {' + '.join(STATS)}", FINE // 2, "rarity"),
)


def suspicious_entry_scores(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Return each entry's anomaly score, review rank and most anomalous trait."""
    traits_df = _bin_traits(read_table(spark, source, CREATURES))
    names = sql_array(trait.name for trait in TRAITS)

    # Store surprise as integer thousandths so that the sum is independent of aggregation order.
    max_count = F.max("count").over(Window.partitionBy("trait", "context"))
    columns = {
        "trait_name": F.expr(f"{names}[trait]"),
        "surprise": F.floor(1000 * F.ln(max_count / F.col("count"))),
    }
    histograms_df = (
        traits_df.groupBy("cell", "trait", "context", "bin")
        .count()
        .withColumns(columns)
    )
    model_df = VersionedTable(output_folder(spark, target) / MODEL_TABLE).replace(
        histograms_df
    )

    # An entry's traits are in the same partition, so they are aggregated map-side before the shuffle.
    scored_df = (
        lookup_join(traits_df, model_df.select("cell", "surprise"), ["cell"])
        .groupBy("entry", "id", "name")
        .agg(
            F.expr("sqrt(sum(surprise * surprise)) / 1000 AS score"),
            F.expr(
                f"{names}[int(max(surprise * {len(TRAITS)} + trait) % {len(TRAITS)})] AS oddest_trait"
            ),
        )
        .drop("entry")
    )
    return with_ordinal_rank(
        scored_df, F.col("score"), ["id", "name", "oddest_trait"], "review_rank"
    )


def _bin_traits(creatures_df: DataFrame) -> DataFrame:
    """Return one row per entry and trait. ``cell`` encodes (trait, context, bin); null values get a null bin."""
    values = ", ".join(f"double({trait.value})" for trait in TRAITS)
    scales = sql_array((trait.scale for trait in TRAITS), "int")
    context_indices = sql_array(
        (list(CONTEXTS).index(trait.context) for trait in TRAITS), "int"
    )
    return (
        creatures_df.selectExpr(
            "monotonically_increasing_id() AS entry",
            "id",
            "name",
            f"array({', '.join(CONTEXTS.values())}) AS contexts",
            f"array({values}) AS numbers",
        )
        .selectExpr(
            "entry",
            "id",
            "name",
            "contexts",
            "posexplode_outer(numbers) AS (trait, number)",
        )
        .selectExpr(
            "* EXCEPT (contexts, number)",
            f"contexts[{context_indices}[trait]] AS context",
            f"try_cast(rint({scales}[trait] * asinh(number)) AS int) AS bin",
        )
        .selectExpr(
            "*",
            f"shiftleft(bigint(context * {len(TRAITS)} + trait), 32) + nvl(bin, 1000000) AS cell",
        )
    )
