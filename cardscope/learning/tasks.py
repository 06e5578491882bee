"""The three learning tasks and their labels.

A few cards have a sentinel value far below all real loyalty scores. So besides predicting the score
of ``all`` cards, the models predict the score of ``normal`` cards and the probability of being an ``outlier``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

# Scores below the threshold are outliers, and all outliers have the same sentinel value.
OUTLIER_THRESHOLD = -30.0
OUTLIER_SENTINEL = -33.219281

ALL, NORMAL, OUTLIER = TASKS = ("all", "normal", "outlier")


def outlier_flag(threshold: float = OUTLIER_THRESHOLD) -> Column:
    """Return 1 if ``target`` is strictly below the threshold, 0 if it is not, and null if it is null."""
    return (col("target") < threshold).cast("int")


def task_label(task: Column) -> Column:
    """Return a card's label for a task. It is null for test cards, and for outliers in the ``normal`` task."""
    uses_target = (task == ALL) | ((task == NORMAL) & (outlier_flag() == 0))
    return when(uses_target, col("target")).when(
        task == OUTLIER, outlier_flag().cast("double")
    )


def with_label(cards_df: DataFrame, task: Column) -> DataFrame:
    """Add ``label`` and drop the training cards that have no label for the task."""
    labelled_df = cards_df.withColumn("label", task_label(task))
    return labelled_df.where(col("label").isNotNull() | (col("split") == "test"))


def join_labels(df: DataFrame, cards_df: DataFrame) -> DataFrame:
    """Inner join ``cards_df`` to add ``split`` and ``label``, dropping training rows with no label for their ``task``."""
    return with_label(
        df.join(cards_df.select("card_id", "split", "target"), "card_id"), col("task")
    )
