import re

import pytest

from bestiary.llm.decontamination import find_contamination
from bestiary.operators.shape import create_literal_df
from tests.comparison import get_query_plan
from tests.llm.corpus import (
    make_documents_df,
    sort_rows,
    lowercase_ascii,
    generate_text,
    with_clashing_columns,
    with_edge_case_rows,
)

QUESTION = generate_text(1, 30)
ITEMS = [
    (10, QUESTION),
    (10, QUESTION),
    (9, f"{QUESTION} and more"),
    (2, "Again, again!"),
    (3, "x"),
    (4, None),
    (5, "?!"),
    (None, "naïve"),
    *(
        (100 + i, f"{generate_text(2, 20)} {generate_text(100 + i, 15)}")
        for i in range(12)
    ),
]


def make_benchmark_df(spark, items):
    return create_literal_df(spark, items, "item_id long, text string")


def extract_normalized_words(text: str | None) -> tuple[str, ...]:
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_ascii(text)))


def brute_force_overlap(doc_id: int | None, text: str | None) -> tuple:
    words = extract_normalized_words(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item_words in (
        (item_id, extract_normalized_words(item_text)) for item_id, item_text in ITEMS
    ):
        ngram_size = min(13, len(item_words))
        ngrams = {
            item_words[start : start + ngram_size]
            for start in range(len(item_words) - ngram_size + 1)
        } - {()}
        for start in (
            start
            for start in range(len(words))
            if words[start : start + ngram_size] in ngrams
        ):
            hit_positions.update(range(start, start + ngram_size))
            item_ids.add(item_id)
    clean_words = tuple(
        word for position, word in enumerate(words) if position not in hit_positions
    )
    return (
        doc_id,
        len(words),
        len(hit_positions),
        sorted(item_ids - {None}),
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
        clean_words,
    )


@pytest.mark.parametrize(
    "limits", [{}, {"shard_bytes": 500, "benchmark_block_bytes": 2000}]
)
def test_contamination_matches_brute_force_search(spark, limits):
    thirteen_gram = " ".join(QUESTION.split()[5:18])
    rows = with_edge_case_rows(
        [
            f"{generate_text(3, 20_000)} {QUESTION.upper().replace(' ', ', ')}",
            f"{thirteen_gram} {generate_text(4, 247)}",
            f"{thirteen_gram} {generate_text(4, 248)}",
            " ".join(QUESTION.split()[:12]),
            " ".join(QUESTION.split()[12:24]),
            f"{generate_text(2, 20)} {generate_text(103, 15)} é {thirteen_gram}",
        ]
    )
    docs = with_clashing_columns(
        make_documents_df(spark, rows, 1), "spans", "item_ids", "n_hit", "N_WORDS"
    )
    results = find_contamination(
        docs, make_benchmark_df(spark, ITEMS), **limits
    ).collect()
    actual = [
        (
            r.doc_id,
            r.n_words,
            r.n_hit,
            r.item_ids,
            r.contaminated,
            extract_normalized_words(r.clean_text),
        )
        for r in results
    ]
    assert sort_rows(actual) == sort_rows(brute_force_overlap(*row) for row in rows)
    assert {row.found for row in results} == {"extra"}


def test_merges_overlapping_and_adjacent_matches(spark):
    benchmark_df = make_benchmark_df(
        spark, [(1, "b c"), (2, "c d"), (3, "e"), (4, "g")]
    )
    result = find_contamination(
        make_documents_df(spark, [(1, "é, B c; d e f (g).")]), benchmark_df
    ).first()
    assert [tuple(span) for span in result.spans] == [(1, 5, 4, 12), (6, 7, 16, 17)]
    assert result.clean_text == "é,  f ()."


def test_empty_tables(spark):
    assert (
        find_contamination(
            make_documents_df(spark, []), make_benchmark_df(spark, ITEMS)
        ).collect()
        == []
    )
    result = find_contamination(
        make_documents_df(spark, [(1, QUESTION)]), make_benchmark_df(spark, [])
    ).first()
    assert (result.n_words, result.n_hit, result.item_ids, result.clean_text) == (
        30,
        0,
        [],
        QUESTION,
    )


def test_searches_corpus_once_without_shuffle(spark):
    docs = spark.range(10).selectExpr("id AS doc_id", "string(id) AS text")
    plan = get_query_plan(
        find_contamination(docs, make_benchmark_df(spark, ITEMS)).where(
            "NOT contaminated"
        )
    )
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
