"""Train/holdout split for the classifiers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def split_train_holdout(
    df: DataFrame, label_column: str
) -> tuple[DataFrame, DataFrame]:
    """Return the training and holdout sets. The holdout has unlabelled rows, plus every fifth id for evaluation.

    Splitting by id prevents duplicates of a creature from leaking across the split.
    """
    is_train = F.col(label_column).isNotNull() & (F.col("id") % 5 != 0)
    return df.where(is_train), df.where(~is_train)
