"""Integration tests that run the jobs against the sample tables."""

import zlib

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from bestiary.llm import queries, statements
from tests.comparison import assert_same_rows
from tests.llm.test_packing import validate_and_count_sequences
from tests.llm.test_token_counts import library_encoder

REFERENCE_SQL = {
    queries.benchmark_overlap: statements.BENCHMARK_OVERLAP_SQL,
    queries.url_verdicts: statements.URL_VERDICTS_SQL,
    queries.near_duplicate_groups: statements.NEAR_DUPLICATE_GROUPS_SQL,
    queries.repeated_passages: statements.REPEATED_PASSAGES_SQL,
    queries.nearest_vectors: statements.NEAREST_VECTORS_SQL,
}


@pytest.fixture(scope="module")
def source(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="module")
def texts(source) -> dict[int, str]:
    return {
        row["doc_id"]: row["text"] or ""
        for row in pq.read_table(f"{source}/documents.parquet").to_pylist()
    }


def run_statement(statement: str, source: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark", "pages", "embeddings"):
            connection.read_parquet(f"{source}/{table}.parquet").create_view(table)
        return connection.sql(statement).to_arrow_table()


@pytest.mark.parametrize("job", REFERENCE_SQL, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, source, job):
    assert_same_rows(job(spark, source), run_statement(REFERENCE_SQL[job], source))


def test_token_counts_match_tokenizer_library(spark, source, texts):
    counts = {
        doc_id: len(library_encoder(queries.COUNTING_TOKENIZER)(text))
        for doc_id, text in texts.items()
    }
    expected = [
        (doc_id, len(texts[doc_id].encode()), count, count > 4096)
        for doc_id, count in counts.items()
    ]
    assert sorted(queries.token_counts(spark, source).collect()) == sorted(expected)


def test_packed_pieces_match_tokenizer_library_with_minimal_padding(
    spark, source, texts
):
    pieces = queries.packed_pieces(spark, source).collect()
    expected = []
    for doc_id, text in texts.items():
        ids = np.array([*library_encoder(queries.PACKING_TOKENIZER)(text), 0], "<u4")
        chunks = enumerate(np.split(ids, range(2048, len(ids), 2048)))
        expected += [
            (doc_id, index, 2048 * index, len(chunk), zlib.crc32(chunk))
            for index, chunk in chunks
        ]
    assert sorted(piece[:5] for piece in pieces) == sorted(expected)
    assert (
        validate_and_count_sequences(pieces, 2048)
        < sum(piece.length for piece in pieces) / 2048 + 2
    )


def test_language_model_beats_unigram_baseline_on_held_out_documents(spark, source):
    scores = queries.language_model_scores(spark, source).collect()
    held_out = [row for row in scores if row.held_out]
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 7 == 2)
        for row in scores
    )
    assert {row.train_tokens for row in scores} == {
        sum(row.n_tokens for row in scores if not row.held_out)
    }
    assert sum(row.score for row in held_out) > 0.95 * sum(
        row.base_score for row in held_out
    )


@pytest.mark.parametrize(
    ("job", "truth", "is_right"),
    [
        (queries.quality_scores, "labels", "predicted = quality"),
        (queries.language_predictions, "documents", "lang_pred = lang"),
    ],
)
def test_classifier_accuracy_on_held_out_documents(spark, source, job, truth, is_right):
    evaluation_df = job(spark, source).join(
        queries.read_corpus_table(spark, source, truth), "doc_id"
    )
    assert (
        evaluation_df.where("held_out").agg(F.expr(f"avg(int({is_right}))")).first()[0]
        > 0.97
    )
