"""Small test corpora. All texts are synthetic, including the deliberately malformed ones."""

import random
import re

from pyspark.sql import DataFrame, SparkSession

from bestiary.operators.shape import create_literal_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "123 456",
    "  Two  Spaces\n\nand\tTABS ",
    "naïve nai\u0308ve ΣΊΣΥΦΟΣ İ 語 🙂 a\xa0 b\u3000  c\u2028d\x85e",
    "nul\0inside \x1c\x1f it's they'll 3.14 <s> </s> <|endoftext|> a▁b ▁ ▁▁",
    "w" * 70_000,
    "again " * 5_000,
]


def generate_text(seed: int, num_words: int, vocabulary: int = 3000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def mutate_text(text: str, seed: int, num_edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{seed}"
    return " ".join(words)


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowercase_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def with_edge_case_rows(texts: list[str]) -> list[tuple[int | None, str | None]]:
    """Assign IDs to ``texts`` and append the edge case texts, a duplicate row, a reused ID and two null-ID rows."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [
        *rows,
        (-1, generate_text(-1, 60)),
        (-1, generate_text(-1, 60)),
        (0, generate_text(900, 60)),
        (None, generate_text(901, 60)),
        (None, None),
    ]


def make_documents_df(
    spark: SparkSession, rows: list[tuple], num_partitions: int = 3
) -> DataFrame:
    return create_literal_df(spark, rows, "doc_id long, text string").repartition(
        num_partitions
    )


def with_clashing_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with the operators' output or intermediate columns, or require quoting."""
    extra_columns = [
        *names,
        "row",
        "key_id",
        "key_hash",
        "copies",
        "count",
        "found",
        "`a.b c`",
    ]
    return df.selectExpr("*", *(f"'extra' AS {name}" for name in extra_columns))


def sort_rows(rows) -> list[tuple]:
    return sorted((tuple(row) for row in rows), key=repr)
