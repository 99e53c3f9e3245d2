"""A five-stage ``bestiary.llm`` pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output, and the folder containing the ``labels`` and ``benchmark``
tables. All stages but the last preserve their input columns, regardless of name, and pass unaffected documents
through unchanged. Every stage handles nulls, duplicate rows and empty tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bestiary.llm.decontamination import find_contamination
from bestiary.llm.near_duplicates import drop_near_duplicates
from bestiary.llm.packing import split_into_pieces, pack_pieces
from bestiary.llm.quality import fit_quality_model, score_quality
from bestiary.llm.queries import PACKING_TOKENIZER, read_corpus_table, read_documents
from bestiary.llm.substring_dedup import remove_repeated_spans
from bestiary.operators.shape import stack
from bestiary.paths import output_folder
from bestiary.sinks.versioned import VersionedTable


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on all labelled documents.

    Null text is scored as empty. If there are no labels, all documents are kept.
    """
    model = fit_quality_model(docs, read_corpus_table(spark, sf_dir, "labels"))
    return (
        score_quality(_wrap_rows_in_struct(docs), model)
        .where("predicted = 1")
        .select("row.*")
    )


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the lowest ID. Texts with no words never count as duplicates."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every occurrence of a duplicated span, and drop documents that lose all their words.

    If an ``n_chars`` column is present, it is recomputed for modified texts.
    """
    cleaned_df = remove_repeated_spans(
        docs.select(
            "doc_id", "text", F.struct("*").withField("text", F.lit("")).alias("row")
        )
    )
    row_struct = F.col("row").withField("text", F.col("clean_text"))
    if "n_chars" in docs.columns:
        clean_length = F.length("clean_text").cast(docs.schema["n_chars"].dataType)
        row_struct = row_struct.withField(
            "n_chars",
            F.when(F.col("n_removed") > 0, clean_length).otherwise(
                F.col("row.n_chars")
            ),
        )
    should_keep = (F.size("spans") == 0) | F.col("clean_text").rlike(r"\S")
    return cleaned_df.where(should_keep).select(row_struct.alias("row")).select("row.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with benchmark text."""
    flagged_df = find_contamination(
        _wrap_rows_in_struct(docs), read_corpus_table(spark, sf_dir, "benchmark")
    )
    return flagged_df.where("NOT contaminated").select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document piece's token IDs and position in a 2,048-token sequence. See ``assemble_sequences``."""
    return pack_pieces(split_into_pieces(docs, PACKING_TOKENIZER)).pieces


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("near_dedup", keep_one_of_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(
    spark: SparkSession, sf_dir: str, target: str | None = None, resume: bool = False
) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed pieces.

    Each stage publishes a Parquet table under ``target``, or in the session's shared folder, for the next to read.
    Every table records its input lineage. With ``resume``, a stage is skipped if ``target`` already has its output for
    the current input, so a failed run continues where it stopped, while changed source files trigger a full rerun.
    """
    if resume and not target:
        raise ValueError("only a run with a target can be resumed")
    folder = output_folder(spark, target)
    docs = read_documents(spark, sf_dir)
    input_version = _fingerprint_source(spark, sf_dir) if target else None
    for name, stage in STAGES:
        table = VersionedTable(folder / name)
        if not resume or table.note("origin") != input_version:
            table.replace(stage(spark, docs, sf_dir), origin=input_version)
        docs = table.read()
        input_version = table.current().parts[0].folder
    return docs


def _fingerprint_source(spark: SparkSession, sf_dir: str) -> str:
    """Hash the paths, sizes and modification times of all input files, without reading any data columns."""
    file_hash_expr = "xxhash64(_metadata.file_path, _metadata.file_size, _metadata.file_modification_time) AS stamp"
    source_dfs = (
        read_corpus_table(spark, sf_dir, name)
        for name in ("documents", "labels", "benchmark")
    )
    return str(
        stack(df.selectExpr(file_hash_expr) for df in source_dfs)
        .distinct()
        .agg(F.bit_xor("stamp"))
        .first()[0]
    )


def _wrap_rows_in_struct(docs: DataFrame) -> DataFrame:
    """Nest each input row in a struct column to avoid name collisions with columns that operators add."""
    return docs.select("doc_id", "text", F.struct("*").alias("row"))
