"""Tests for scoring synthetic rows with an ensemble of random trees of varying depth."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.linalg import Vectors

from cardscope.learning import trees, vectors
from cardscope.learning.trees import NODE_DTYPE, BoostedTrees
from tests.support.plain_boosting import find_leaf_indices, staged_margins

RNG = np.random.default_rng(8)
FEATURES = RNG.integers(-2, 3, (90, 7)).astype(float)


def make_tree(num_splits):
    nodes = [(0, 0.0, i, i, RNG.normal()) for i in range(2 * num_splits + 1)]
    for left in range(1, len(nodes), 2):
        parent = RNG.choice([i for i in range(left) if nodes[i][2] == i])
        nodes[parent] = (RNG.integers(1, 6), RNG.integers(-2, 2), left, left + 1, 0.0)
    return np.array(nodes, NODE_DTYPE)


def test_small_batch_traversal_matches_reference_predictions_and_leaves(
    spark, monkeypatch
):
    monkeypatch.setattr(trees, "_PATHS_AT_ONCE", 100)
    model = BoostedTrees(1.0, [make_tree(num_splits) for num_splits in range(15)])
    df = spark.createDataFrame(
        [(i, Vectors.dense(row)) for i, row in enumerate(FEATURES)],
        ["card_id", "features"],
    )
    scored_df = model.predict(df.coalesce(1), "prediction").select(
        "card_id", "prediction", model.leaves()
    )
    _, predictions, leaves = zip(*sorted(scored_df.collect()))
    assert predictions == pytest.approx(staged_margins(model, FEATURES)[-1])
    assert np.transpose(leaves).tolist() == [
        list(find_leaf_indices(tree, FEATURES)) for tree in model.trees
    ]


def test_extract_slots_avoids_full_scan_of_dense_vectors(monkeypatch):
    dense = [{"indices": None, "values": row} for row in FEATURES]
    mixed = pa.array([{"indices": [4], "values": [9.0]}, *dense])
    slots = np.array([1, 4, 6])
    assert vectors.extract_slots(mixed, slots).tolist() == [
        [0, 9, 0],
        *FEATURES[:, slots].tolist(),
    ]
    assert vectors.extract_slots(mixed[1:], np.array([0, 7])).tolist() == [
        [value, 0] for value in FEATURES[:, 0]
    ]
    monkeypatch.setattr(
        vectors,
        "stored_cells",
        lambda *_: pytest.fail("every cell of every vector is visited"),
    )
    assert (
        vectors.extract_slots(mixed[1:], slots).tolist() == FEATURES[:, slots].tolist()
    )
