"""Tests for vectorizing sparse feature tables without densifying them. All data is synthetic."""

import math

import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import SparseVector
from pyspark.sql.functions import array, col, lit

from cardscope.learning.validation import Folds
from cardscope.learning.vectors import to_mllib_vectors
from cardscope.operators.matrix import FeatureBlock, FeatureMatrix
from cardscope.sources.vector_store import (
    append_dense_features,
    append_sparse_features,
    sparse_vector,
)

RUNS = [
    (0, 6, [math.inf, -math.inf]),
    (0, 0, [1.5, 0.0, None]),
    (2, 3, [math.nan, -0.0, -2.0]),
    (3, 1, [0.0]),
]


@pytest.fixture
def features(spark):
    runs_df = spark.createDataFrame(
        RUNS, "card_id bigint, start int, values array<double>"
    )
    block = FeatureBlock(runs_df, "card_id", tuple("abcdefghi"))
    return FeatureMatrix.from_gathered(
        block.gathered(spark.range(5).toDF("card_id")), block.names, fill=0.0
    )


def test_sparse_vectors_from_runs_match_dense_vectors(features):
    dense_matrix = FeatureMatrix(features.rows, features.names)
    sparse, dense = (
        dict(to_mllib_vectors(matrix).collect()) for matrix in (features, dense_matrix)
    )
    assert all(isinstance(vector, SparseVector) for vector in sparse.values())
    assert [len(sparse[card].values) for card in range(5)] == [4, 0, 2, 0, 0]
    assert all(
        sparse[card].toArray().tolist() == dense[card].toArray().tolist()
        for card in range(5)
    )


@pytest.mark.parametrize(("card", "entries"), [(1, {}), (2, {3: -1e31, 5: -2.0})])
def test_filtered_matrix_is_vectorized_without_densifying(
    features, capsys, card, entries
):
    vectors_df = to_mllib_vectors(features.where(col("card_id") == card))
    vectors_df.explain()
    assert "array_repeat" not in capsys.readouterr().out
    assert dict(vectors_df.collect()) == {card: SparseVector(9, entries)}


def test_fold_partition_count_depends_on_stored_entries_not_vector_size(spark):
    rows = [(card, SparseVector(5_000_000, {card: 1.0}), 1.0) for card in range(200)]
    folds = Folds.of(
        spark.createDataFrame(rows, ["card_id", "features", "label"]), 2, seed=1
    )
    assert (folds.sizes, folds.rows.rdd.getNumPartitions()) == ((100, 100), 1)


def test_append_sparse_features_matches_append_dense_features(features):
    stored_vector = sparse_vector(lit(6), array("card_id"), array(lit(7.0)))
    df = to_mllib_vectors(features).select(
        "*", stored_vector, vector_to_array("features").alias("dense")
    )
    actual = dict(df.select("card_id", append_sparse_features("features")).collect())
    assert tuple(actual[2]) == (0, 15, [2, 9, 11], [7.0, -1e31, -2.0])
    assert len(actual) == 5 and actual == dict(
        df.select("card_id", append_dense_features("dense")).collect()
    )
