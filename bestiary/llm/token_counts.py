"""Exact token counts, in one pass and without a shuffle."""

from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bestiary.llm.tasks import make_text_udf
from bestiary.llm.vocabulary import load_vocabulary


def count_tokens(docs: DataFrame, tokenizer: str | Path) -> DataFrame:
    """Add or replace ``n_tokens``, the number of tokens that ``tokenizer`` produces for the full text.

    Pre-tokens known to encode to a single token count as one, and only the rest are merged; see ``vocabulary``.
    BOS and EOS tokens are excluded, and nothing is truncated. Null and empty texts have zero tokens, and invalid
    UTF-8 is treated as U+FFFD. Every row gets a count, including duplicates; empty input gives empty output.
    """
    vocabulary = load_vocabulary(tokenizer)
    count_udf = make_text_udf(lambda texts: pa.array(vocabulary.count(texts)), "bigint")
    return docs.withColumn("n_tokens", count_udf(F.make_valid_utf8("text")))
