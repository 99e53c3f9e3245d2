import numpy as np
import pytest

from bestiary.operators.shape import create_literal_df
from corpus_pipeline import STAGES, run
from tests.comparison import stored
from tests.faults import crash_before_commit
from tests.llm.corpus import (
    make_documents_df,
    mutate_text,
    generate_text,
    with_clashing_columns,
    with_edge_case_rows,
)
from tests.llm.test_token_counts import library_encoder

PASSAGE = generate_text(500, 60)
QUESTION = generate_text(501, 20)


def write_source(spark, source_dir, rows, labels) -> str:
    docs_df = make_documents_df(spark, rows).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )
    clashing_df = with_clashing_columns(
        docs_df, "score", "predicted", "spans", "clean_text", "n_words", "contaminated"
    )
    clashing_df.write.parquet(f"{source_dir}/documents.parquet")
    create_literal_df(spark, labels, "doc_id long, quality int").write.parquet(
        f"{source_dir}/labels.parquet"
    )
    create_literal_df(
        spark, [(1, QUESTION)], "item_id long, text string"
    ).write.parquet(f"{source_dir}/benchmark.parquet")
    return str(source_dir)


def test_each_stage_removes_only_expected_content(spark, inbox, target):
    texts = {doc_id: generate_text(doc_id, 100 + doc_id) for doc_id in range(60)}
    # Synthetic texts, deliberately corrupted for this test.
    low_quality = {
        doc_id: generate_text(doc_id, 100).replace(" ", "$$$ ")
        for doc_id in range(100, 130)
    }
    overlap_cases = {
        200: mutate_text(texts[0], 1, 1),
        201: texts[1],
        202: f"{generate_text(202, 50)}\n{PASSAGE}",
        203: f"{PASSAGE} {generate_text(203, 50)}",
        204: " ".join(PASSAGE.split()[:45] * 2),
        205: f"{generate_text(205, 100)} {QUESTION}",
    }
    labels = [
        (doc_id, int(doc_id not in low_quality))
        for doc_id in [*range(50), *range(100, 125), 202, 204]
    ]
    source = write_source(
        spark, inbox, list((texts | low_quality | overlap_cases).items()), labels
    )
    pieces_df = run(spark, source, target.uri)

    expected, source_dtypes = (
        texts | low_quality | overlap_cases,
        spark.read.parquet(f"{source}/documents.parquet").dtypes,
    )
    for (name, _), dropped_ids in zip(
        STAGES, [low_quality, [200, 201], [204], [205]], strict=False
    ):
        expected = {
            doc_id: text
            for doc_id, text in expected.items()
            if doc_id not in dropped_ids
        }
        if name == "substring_dedup":
            expected |= {
                202: f"{generate_text(202, 50)}\n",
                203: f" {generate_text(203, 50)}",
            }
        stage_df = stored(target, name)
        assert stage_df.dtypes == source_dtypes
        assert sorted(row[:4] for row in stage_df.collect()) == [
            (n, t, len(t), "extra") for n, t in expected.items()
        ]
    token_ids = {
        row.doc_id: np.frombuffer(row.ids, "<u4").tolist()
        for row in pieces_df.collect()
    }
    assert token_ids == {
        doc_id: [*library_encoder("word_bpe_49k.json")(text), 0]
        for doc_id, text in expected.items()
    }


@pytest.mark.parametrize(
    ("rows", "packed"),
    [([], set()), (with_edge_case_rows([]), {None, -1, *range(9)})],
    ids=["empty", "odd"],
)
def test_pipeline_handles_edge_case_and_empty_input(spark, inbox, rows, packed):
    assert {
        row.doc_id for row in run(spark, write_source(spark, inbox, rows, [])).collect()
    } == packed


def test_resumes_from_failed_stage_and_restarts_after_source_append(
    spark, inbox, target, monkeypatch
):
    source = write_source(spark, inbox, [(1, "a")], [])
    calls = []
    stages = [
        (name, lambda _, docs_df, __, name=name: calls.append(name) or docs_df)
        for name in ("first", "second")
    ]
    monkeypatch.setattr("corpus_pipeline.STAGES", stages)
    with crash_before_commit("second"):
        run(spark, source, target.uri)
    assert run(spark, source, target.uri, resume=True).count() == 1
    assert calls == ["first", "second", "second"]

    spark.read.parquet(f"{source}/documents.parquet").write.parquet(
        f"{source}/documents.parquet", "append"
    )
    assert run(spark, source, target.uri, resume=True).count() == 2
    assert calls[3:] == ["first", "second"]
    with pytest.raises(ValueError, match="target"):
        run(spark, source, resume=True)
