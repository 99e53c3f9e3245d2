"""Jobs that run each operator on the tables in one directory, with production settings and compact output.

The tables are ``documents``, ``labels``, ``benchmark``, ``pages`` and ``embeddings``, each stored as ``<name>.parquet``.
Jobs that evaluate a model hold out a fixed fraction of the documents, selected by a checksum of the id.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bestiary.llm.decontamination import find_contamination
from bestiary.llm.frames import working_tables
from bestiary.llm.language_id import fit_language_model, identify_languages
from bestiary.llm.language_model import fit_bigram_model
from bestiary.llm.near_duplicates import group_near_duplicates
from bestiary.llm.packing import split_into_pieces, pack_pieces
from bestiary.llm.perplexity import score_texts
from bestiary.llm.quality import fit_quality_model, score_quality
from bestiary.llm.substring_dedup import remove_repeated_spans
from bestiary.llm.token_counts import count_tokens
from bestiary.llm.top_k import quantize, top_k
from bestiary.llm.url_filter import apply_url_rules
from bestiary.operators.shape import create_literal_df

COUNTING_TOKENIZER = "piece_bpe_32k.model"
PACKING_TOKENIZER = "word_bpe_49k.json"
TOKEN_LIMIT = 4096
URL_RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]


def read_corpus_table(spark: SparkSession, source: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{source}/{table_name}.parquet")


def read_documents(spark: SparkSession, source: str) -> DataFrame:
    """Read the documents, repartitioning if there are too few files and partitions to use all cores."""
    docs = read_corpus_table(spark, source, "documents")
    parallelism = spark.sparkContext.defaultParallelism
    if (
        len(docs.inputFiles()) < parallelism
        and docs.rdd.getNumPartitions() < parallelism
    ):
        return docs.repartition(parallelism, F.xxhash64("doc_id", "text"))
    return docs


def token_counts(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds a 4,096-token context window."""
    return count_tokens(read_documents(spark, source), COUNTING_TOKENIZER).selectExpr(
        "doc_id",
        "bigint(coalesce(octet_length(text), 0)) AS n_bytes",
        "n_tokens",
        f"n_tokens > {TOKEN_LIMIT} AS over_limit",
    )


def packed_pieces(spark: SparkSession, source: str) -> DataFrame:
    """Pack documents into 2,048-token sequences. Return each piece's position, with a checksum replacing its token ids."""
    pieces = split_into_pieces(read_documents(spark, source), PACKING_TOKENIZER)
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    ).pieces


def benchmark_overlap(spark: SparkSession, source: str) -> DataFrame:
    """Measure each document's overlap with the benchmark, with a digest of the matching item ids."""
    contamination = find_contamination(
        read_documents(spark, source), read_corpus_table(spark, source, "benchmark")
    )
    return contamination.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(CAST(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "contaminated",
    )


def url_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Return each page's matching rule and verdict from ``URL_RULES``. Unmatched pages are allowed."""
    rules = create_literal_df(
        spark, URL_RULES, "verdict string, host string, path string"
    )
    verdicts = apply_url_rules(read_corpus_table(spark, source, "pages"), rules)
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def language_model_scores(spark: SparkSession, source: str) -> DataFrame:
    """Train on 6/7 of the documents and return every document's Pitman-Yor and unigram baseline log10 probabilities."""
    docs = read_documents(spark, source)
    held_out = _is_held_out(7, 2)
    with working_tables(docs) as store:
        model = fit_bigram_model(docs.where(~held_out), store)
        scores = score_texts(docs, model, passes=min(2, 1 + model.tokens // 10**7))
    train_tokens = F.lit(model.tokens).cast("long").alias("train_tokens")
    return scores.select(
        "doc_id",
        held_out,
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def near_duplicate_groups(spark: SparkSession, source: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using a Jaccard threshold of 0.75 on five-word shingles."""
    return group_near_duplicates(read_documents(spark, source))


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's probability of good quality with a model trained on two thirds of the labels."""
    docs = read_documents(spark, source)
    held_out = _is_held_out(3, 1)
    model = fit_quality_model(
        docs, read_corpus_table(spark, source, "labels").where(~held_out)
    )
    return score_quality(docs, model).select("doc_id", held_out, "score", "predicted")


def language_predictions(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's language with a model trained on a sample from two thirds of the documents."""
    docs = read_documents(spark, source)
    held_out = _is_held_out(3, 1)
    model = fit_language_model(docs.where(~held_out))
    return identify_languages(docs, model).select(
        "doc_id", held_out, "lang_pred", "score"
    )


def repeated_passages(spark: SparkSession, source: str) -> DataFrame:
    """Deduplicate 35-word passages. Return each document's removed word count and a digest of the remaining words."""
    normalized_text = F.trim(F.regexp_replace("clean_text", r"\s{2,}|[\t-\r]", " "))
    cleaned = remove_repeated_spans(read_documents(spark, source))
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def nearest_vectors(spark: SparkSession, source: str) -> DataFrame:
    """Find the top five neighbours of every 50th embedding by inner product, after quantizing to steps of 1/256."""
    embeddings = read_corpus_table(spark, source, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize(F.col("embedding"), 256).alias("vector")
    )
    return top_k(vectors.where("vec_id % 50 = 0"), vectors, k=5)


def _is_held_out(num_folds: int, fold: int) -> Column:
    """Flag documents whose id hashes to ``fold``. Documents with a null id are never held out."""
    return (
        (F.crc32(F.col("doc_id").cast("string")) % num_folds)
        .eqNullSafe(fold)
        .alias("held_out")
    )
