"""Read and write the wide feature tables ``<name>_train`` and ``<name>_test``, which share their feature columns."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cardscope.operators.matrix import FeatureMatrix
from cardscope.operators.relational import union_with_label
from cardscope.runtime.concurrency import map_concurrently
from cardscope.sources.schemas import SPLIT_TABLES
from cardscope.sources.workspace import Workspace

LABEL_COLUMNS = ("target", "outliers")


def write_feature_tables(
    workspace: Workspace, name: str, features: FeatureMatrix
) -> None:
    """Write the train and test feature tables with one row per card. Only the train table includes labels."""

    def write_split(split: str) -> None:
        split_df = features.rows.where(col("split") == split).drop(
            "split", *(LABEL_COLUMNS if split == "test" else ())
        )
        workspace.write(
            f"{name}_{split}", FeatureMatrix(split_df, features.names).wide()
        )

    map_concurrently(workspace.spark, write_split, SPLIT_TABLES)


def read_feature_tables(workspace: Workspace, name: str) -> FeatureMatrix:
    """Read the train and test tables into one feature matrix, including ``split``, ``card_id`` and the labels."""
    return build_feature_matrix(
        workspace.read(f"{name}_train"), workspace.read(f"{name}_test")
    )


def build_feature_matrix(train: DataFrame, test: DataFrame) -> FeatureMatrix:
    """Union wide train and test tables into one matrix of the train table's numeric, non-label columns."""
    train_matrix = FeatureMatrix.from_table(
        train,
        ["card_id", *(label for label in LABEL_COLUMNS if label in train.columns)],
    )
    test_matrix = FeatureMatrix.from_table(test, ["card_id"], train_matrix.names)
    return FeatureMatrix(
        union_with_label(
            "split", {"train": train_matrix.rows, "test": test_matrix.rows}
        ),
        train_matrix.names,
    )


def unpivot_with_labels(features: FeatureMatrix) -> DataFrame:
    """Unpivot the matrix to ``(card_id, split, feature, value)`` rows, treating the labels as features."""
    labels = [label for label in LABEL_COLUMNS if label in features.id_columns]
    return (
        features.including(labels)
        .cells()
        .select("card_id", "split", "feature", "value")
    )
