"""Read a folder of CSV files as records, in parallel even when most of the data is in one file.

Spark's ``multiLine`` reader uses one task per file, and a single unmatched quote can corrupt the records after
it. This module splits files and reads them as lines instead. Lines are merged only when one leaves a quoted field
open, a later one closes it correctly, and the result has the expected field count. This keeps a truncated record
or a pair of stray quotes from affecting other records.
"""

import logging
import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bestiary.functions.csv_fields import (
    FIELD,
    QUOTED_TEXT,
    WELL_FORMED_RECORD,
    matches_sql,
)
from bestiary.operators.joins import lookup_join
from bestiary.operators.materialize import materialize, materialize_with_size
from bestiary.operators.ordered import renumber_per_group, scan_aggregated, sum_before
from bestiary.paths import SharedPath
from bestiary.schemas import CREATURES, CSV_RECORDS
from bestiary.sources.tables import read_table

logger = logging.getLogger(__name__)

CSV_PREFIX = "csv:"
CSV_FILES = "*.[cC][sS][vV]{,.gz,.bz2}"

_CSV_NAME_PATTERN = re.compile(r".*\.(?i:csv)(\.gz|\.bz2)?", re.DOTALL)
# Spark's readers skip these files and folders, even when their paths are passed explicitly.
_HIDDEN_PATH_PATTERN = re.compile(r"(\A|/)(\.|_[^=/]*(/|\Z))")

_ENDS_INSIDE_QUOTES = rf'(?:{FIELD},)*+"{QUOTED_TEXT}'
_QUOTE_PREFIXED_LINE = """'"' || line"""

_OPENS_RECORD = matches_sql("line", _ENDS_INSIDE_QUOTES)
_CONTINUES_RECORD = matches_sql(_QUOTE_PREFIXED_LINE, _ENDS_INSIDE_QUOTES)
_CLOSES_RECORD = matches_sql(_QUOTE_PREFIXED_LINE, rf"{WELL_FORMED_RECORD}\r?")


def read_csv_records(spark: SparkSession, source: str) -> DataFrame:
    """Read records from ``csv:<folder>``, or from the CSV records table at any other source location.

    Logs a warning for skipped files in a folder, and raises ``ValueError`` if any of them is a CSV file.
    """
    if not str(source).startswith(CSV_PREFIX):
        return read_table(spark, source, CSV_RECORDS)
    folder = SharedPath(spark, source.removeprefix(CSV_PREFIX))
    if hidden_files := list(
        filter(_CSV_NAME_PATTERN.fullmatch, report_unread_files(folder))
    ):
        raise ValueError(
            f"Spark cannot read names that begin with _ or a dot: rename {hidden_files} in {folder}"
        )
    return read_csv_files(folder)


def report_unread_files(folder: SharedPath) -> list[str]:
    """Log and return the skipped files under ``folder``, excluding checksums and ``_SUCCESS`` markers."""
    names = (
        [name for name in folder.files() if not name.endswith((".crc", "_SUCCESS"))]
        if folder.is_folder()
        else []
    )
    if skipped := [
        name
        for name in names
        if _HIDDEN_PATH_PATTERN.search(name) or not _CSV_NAME_PATTERN.fullmatch(name)
    ]:
        logger.warning("these files in %s are not read: %s", folder, ", ".join(skipped))
    return skipped


def read_csv_files(folder: SharedPath, paths: list[str] | None = None) -> DataFrame:
    """Read the CSV files under ``folder`` recursively, or only the given ``paths``, as one row per record.

    ``file_name`` is relative to the folder, and ``record_no`` is the record's starting line number. Record ids
    are ordered by file modification time, then by file name.
    """
    lines = _read_numbered_lines(folder, paths)
    join_keys = ["stretch", "is_edge"]
    multiline_groups = materialize_with_size(_group_multiline_records(lines))
    multiline_df = (
        lookup_join(lines, multiline_groups, join_keys)
        .groupBy("file_name", "opened_at")
        .agg(
            F.min("record_id").alias("record_id"),
            F.min("record_no").alias("record_no"),
            F.expr(
                r"array_join(sort_array(collect_list(struct(record_no, line))).line, '\n') AS line"
            ),
        )
        .drop("opened_at")
    )
    single_line_df = lookup_join(lines, multiline_groups, join_keys, "anti").select(
        *multiline_df.columns
    )
    records = single_line_df.unionByName(materialize(multiline_df)).withColumn(
        "record_text", F.regexp_replace("line", r"\r\z", "")
    )
    return records.select(*CSV_RECORDS.columns)


def _read_numbered_lines(folder: SharedPath, paths: list[str] | None) -> DataFrame:
    """Read lines, number them within each file split, then offset them by the totals of the preceding splits.

    ``is_edge`` marks a line that cannot be in the middle of a quoted field; each such line starts a new ``stretch``.
    """
    split_keys = ["modified", "file_name", "split_start"]
    split_window = Window.partitionBy(*split_keys).orderBy("read_order")
    reader = folder.spark.read.options(
        lineSep="\n", pathGlobFilter=CSV_FILES, recursiveFileLookup=True
    )
    depth = len(re.findall("[^/]+", folder.absolute()))
    relative_path_sql = (
        f"regexp_replace(_metadata.file_path, '^([^/]+/+){{0,{depth}}}', '')"
    )
    lines = materialize(
        reader.text(folder.uri if paths is None else paths)
        .selectExpr(
            "value AS line",
            f"url_decode(replace({relative_path_sql}, '+', '%2B')) AS file_name",
            "_metadata.file_modification_time AS modified",
            "_metadata.file_block_start AS split_start",
            "monotonically_increasing_id() AS read_order",
        )
        .withColumn("is_edge", ~F.expr(_CONTINUES_RECORD))
        .withColumns(
            {
                "lines": F.row_number().over(split_window),
                "edges": F.count_if("is_edge").over(split_window),
            }
        )
    )
    splits = lines.groupBy(*split_keys).agg(
        F.max("lines").alias("lines"), F.max("edges").alias("edges")
    )
    splits = scan_aggregated(
        splits,
        [],
        split_keys,
        lines_before=sum_before("lines"),
        edges_before=sum_before("edges"),
    )
    splits = scan_aggregated(
        splits.rows, ["file_name"], ["split_start"], lines_above=sum_before("lines")
    )
    return lookup_join(
        lines,
        splits.select(*split_keys, "lines_before", "edges_before", "lines_above"),
        split_keys,
    ).selectExpr(
        "lines_before + lines AS record_id",
        "file_name",
        "lines_above + lines AS record_no",
        "line",
        "is_edge",
        "edges_before + edges AS stretch",
    )


def _group_multiline_records(lines: DataFrame) -> DataFrame:
    """Map lines to multiline records: an opening edge, the rest of its ``stretch``, and the next (closing) edge."""
    # Only a line with an odd number of quotes can open or close a multiline field.
    odd_quote_lines = lines.where(
        F.expr("""(length(line) - length(replace(line, '"', ''))) & 1 = 1""")
    )
    boundaries = materialize(
        odd_quote_lines.selectExpr(
            "file_name",
            "stretch",
            f"{_OPENS_RECORD} AS opens",
            f"{_CLOSES_RECORD} AS closes",
        )
    )
    before_closing = boundaries.where("closes").selectExpr(
        "file_name", "stretch - 1 AS stretch"
    )
    links = (
        boundaries.where("opens")
        .join(before_closing, ["file_name", "stretch"])
        .select("stretch")
    )
    links = _filter_by_field_count(links, lines)

    # A line that could either close or open a record is treated as closing, so keep every other consecutive link.
    indexed_links = scan_aggregated(
        links, [], ["stretch"], earlier=sum_before(F.lit(1))
    ).rows
    chains = indexed_links.withColumn("chain", F.col("stretch") - F.col("earlier"))
    valid_links = renumber_per_group(chains, ["chain"], "stretch", "place").where(
        "place & 1 = 1"
    )
    return _expand_record_links(valid_links)


def _expand_record_links(links: DataFrame) -> DataFrame:
    line_keys_sql = "stack(3, stretch, true, stretch, false, stretch + 1, true) AS (stretch, is_edge)"
    return links.selectExpr("stretch AS opened_at", line_keys_sql)


def _filter_by_field_count(links: DataFrame, lines: DataFrame) -> DataFrame:
    """Keep links whose field count matches the file's header or ``CREATURES``, without collecting their lines."""

    def count_delimiters_sql(text_sql: str) -> str:
        return f"""length(regexp_replace({text_sql}, '"[^"]*+"?|[^",]++', ''))"""

    fragment_sql = f"if(is_edge AND stretch = opened_at, line, {_QUOTE_PREFIXED_LINE})"
    records = (
        lookup_join(lines, _expand_record_links(links), ["stretch", "is_edge"])
        .groupBy("file_name", "opened_at")
        .agg(
            F.expr(f"1 + sum({count_delimiters_sql(fragment_sql)}) AS fields"),
            F.min("record_no").alias("record_no"),
        )
    )
    headers = lines.where("record_no = 1").selectExpr(
        "file_name", f"1 + {count_delimiters_sql('line')} AS width"
    )
    has_valid_field_count = (
        f"record_no = 1 OR fields IN (width, {len(CREATURES.columns)})"
    )
    return (
        lookup_join(records, headers, ["file_name"])
        .where(has_valid_field_count)
        .selectExpr("opened_at AS stretch")
    )
