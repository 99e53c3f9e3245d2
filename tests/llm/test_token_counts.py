import json
import os
from collections.abc import Callable
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from bestiary.llm.token_counts import count_tokens
from bestiary.llm.vocabulary import load_vocabulary
from tests.llm.corpus import (
    make_documents_df,
    sort_rows,
    generate_text,
    with_clashing_columns,
    with_edge_case_rows,
)

TOKENIZERS = ["piece_bpe_32k.model", "word_bpe_49k.json", "byte_bpe_50k.json"]
FRAGMENTS = [
    *"  \n\r\t\x1c\x85\xa0\u2003\u3000▁'.;!<|1²éÉßµªΣİ\u0301\xad語🙂",
    "'s",
    "'LL",
]
FRAGMENTS += ["The", "ing", "<|endoftext|>"]
TEXTS = st.lists(
    st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8"), max_size=25
).map("".join)


@cache
def library_encoder(name: str | Path) -> Callable[[str], list[int]]:
    path = str(Path(os.environ["TOKENIZER_DIR"], name))
    if path.endswith(".model"):
        return SentencePieceProcessor(model_file=path).encode
    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def encode_texts(name: str | Path, texts: list[str]) -> list[list[int]]:
    ids, offsets = load_vocabulary(name).encode(pa.array(texts, pa.string()))
    return [
        ids[start:end].tolist()
        for start, end in zip(offsets, offsets[1:], strict=False)
    ]


@pytest.mark.parametrize("name", TOKENIZERS)
@given(texts=st.lists(TEXTS, min_size=1, max_size=8))
@settings(deadline=None, max_examples=300)
def test_token_ids_match_tokenizer_library(name, texts):
    assert encode_texts(name, texts) == [library_encoder(name)(text) for text in texts]


@pytest.mark.parametrize("name", TOKENIZERS)
def test_all_latin1_character_pairs_match_tokenizer_library(name):
    texts = [
        " ".join(chr(first) + chr(second) for second in range(256))
        for first in range(256)
    ]
    assert encode_texts(name, texts) == [library_encoder(name)(text) for text in texts]


@pytest.mark.parametrize("name", TOKENIZERS)
def test_counts_tokens_in_edge_case_rows(spark, name):
    rows = with_edge_case_rows([generate_text(1, 20_000), "The quick brown fox."])
    counts_df = count_tokens(
        with_clashing_columns(make_documents_df(spark, rows), "n_tokens"), name
    )
    expected = [
        (doc_id, len(library_encoder(name)(text or "")), "extra")
        for doc_id, text in rows
    ]
    assert sort_rows(
        counts_df.select("doc_id", "n_tokens", "row").collect()
    ) == sort_rows(expected)


def test_whole_tokens_contains_only_single_token_strings():
    whole_tokens = load_vocabulary("piece_bpe_32k.model").whole_tokens
    assert " the" in whole_tokens and len(whole_tokens) > 30_000
    assert not {"<s>", "<unk>", "<0x0A>"} & set(whole_tokens)


def test_unsupported_tokenizer_falls_back_to_library(tmp_path):
    config = json.loads(
        Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text()
    )
    config["pre_tokenizer"]["add_prefix_space"] = True
    (path := tmp_path / "prefixed.json").write_text(json.dumps(config))
    assert encode_texts(path, ["one two\nthree", ""]) == [
        library_encoder(path)("one two\nthree"),
        [],
    ]


def test_handles_invalid_utf8_and_empty_input(spark):
    invalid_utf8_df = spark.sql("SELECT string(X'61FF') AS text")
    assert count_tokens(invalid_utf8_df, TOKENIZERS[0]).first().n_tokens == len(
        library_encoder(TOKENIZERS[0])("a\ufffd")
    )
    assert count_tokens(make_documents_df(spark, []), TOKENIZERS[0]).collect() == []
