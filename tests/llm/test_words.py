import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from bestiary.llm.frames import iter_broadcast_blocks
from bestiary.llm.tasks import chunk_bounds, map_whole_groups
from bestiary.llm.words import NOT_ALPHANUMERIC, WordBatch
from bestiary.session import session_settings
from tests.llm.corpus import lowercase_ascii, split_on_whitespace

TEXTS = st.lists(
    st.none() | st.text("aZ9 \n\0_é語🙂", max_size=80), min_size=1, max_size=6
)


def to_word_lists(batch: WordBatch) -> list[list[str]]:
    words = [word.decode() for word in batch.strings().to_pylist()]
    return [
        words[start:end]
        for start, end in zip(batch.offsets, batch.offsets[1:], strict=False)
    ]


@given(TEXTS)
@settings(deadline=None)
def test_word_splitting_matches_reference_regexes(texts):
    sliced = pa.array(["before", *texts], pa.string())[1:]
    assert to_word_lists(WordBatch(sliced)) == [
        split_on_whitespace(text) for text in texts
    ]
    normalized_words = [
        re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_ascii(text))
        for text in texts
    ]
    assert (
        to_word_lists(WordBatch(sliced, NOT_ALPHANUMERIC, lower_case=True))
        == normalized_words
    )


def test_word_hash_depends_on_every_byte_and_ignores_context():
    words = {
        "a" * prefix_len + char + "a" * suffix_len
        for prefix_len in range(40)
        for suffix_len in range(40)
        for char in "ab\0"
    }
    hashes = WordBatch(
        pa.array([" ".join(sorted(words)), "\n\n".join(sorted(words))])
    ).hashes.reshape(2, -1)
    assert len(set(hashes[0])) == len(words)
    assert (hashes[0] == hashes[1]).all()


def test_chunks_are_bounded_and_cover_all_texts():
    texts = pa.array(["a" * 300, None, "b" * 5000, "", "c" * 300, "d" * 300])
    assert [(chunk.start, chunk.stop) for chunk in chunk_bounds(texts, 1000)] == [
        (0, 3),
        (3, 6),
    ]


def test_groups_are_not_split_across_batches_or_chunks(spark):
    keys_df = spark.range(3000).selectExpr("id % 70 AS key")
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "17"}
    ):
        sizes_df = map_whole_groups(
            keys_df,
            ["key"],
            lambda _, offsets: {"size": np.diff(offsets)},
            "size long",
            100,
        )
        assert sorted(size for (size,) in sizes_df.collect()) == [42] * 10 + [43] * 60


def test_broadcast_blocks_respect_size_limit(spark):
    blocks = list(
        iter_broadcast_blocks(
            spark.range(300).selectExpr("repeat(string(id % 100), 50) AS text"), 4000
        )
    )
    assert sum(map(len, blocks)) == 100
    assert max(block.nbytes for block in blocks) <= 4000
