"""Scoring, saving and loading of boosted tree models represented as node tables."""

from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import unwrap_udt

from cardscope.functions.arithmetic import constant_array
from cardscope.functions.statistics import logistic
from cardscope.learning.vectors import FEATURES, extract_slots
from cardscope.runtime.workers import apply_arrow_udf

# A tree is an array of nodes in which parents precede their children. A row goes left if its value in the node's
# feature slot is at most the threshold. Both child pointers of a leaf point to the leaf itself.
NODE_DTYPE = np.dtype(
    [
        ("slot", "i4"),
        ("threshold", "f8"),
        ("left_node", "i4"),
        ("right_node", "i4"),
        ("leaf_value", "f8"),
    ]
)
Tree = np.ndarray

_MAX_CELLS_PER_BATCH = 1 << 21
# Number of (row, tree) pairs traversed together, small enough to stay in the CPU cache.
_PATHS_AT_ONCE = 1 << 13


def is_leaf(tree: Tree) -> np.ndarray:
    return tree["left_node"] == np.arange(len(tree))


def _to_list_array(values: np.ndarray) -> pa.Array:
    nested = pa.array(values.ravel())
    for length in reversed(values.shape[1:]):
        nested = pa.ListArray.from_arrays(np.arange(0, len(nested) + 1, length), nested)
    return nested


def _build_leaf_column(
    trees: Sequence[Tree],
    field: str,
    finalize: Callable[[np.ndarray], np.ndarray],
    result: str,
) -> Column:
    """Build a column of type ``result`` by applying ``finalize`` to the (row, tree) matrix of leaf ``field`` values."""
    nodes = np.concatenate([np.empty(0, NODE_DTYPE), *trees])
    sizes = np.array([len(tree) for tree in trees], int)
    roots = np.cumsum(sizes) - sizes
    left, right = (
        nodes[side] + np.repeat(roots, sizes) for side in ("left_node", "right_node")
    )
    slots, node_cols = np.unique(nodes["slot"], return_inverse=True)
    thresholds = nodes["threshold"].copy()
    field_values = nodes[field].copy()
    children, frontier, depth = np.column_stack([right, left]), roots, 0
    while len(frontier := frontier[left[frontier] != frontier]):
        frontier, depth = children[frontier].ravel(), depth + 1
    batch_size = 1 + _MAX_CELLS_PER_BATCH // max(len(slots), len(trees), 1)
    block_size = 1 + _PATHS_AT_ONCE // max(len(trees), 1)

    def traverse_trees(matrix: np.ndarray) -> np.ndarray:
        node_ids = np.tile(roots, len(matrix))
        row_offsets = np.repeat(np.arange(len(matrix)) * len(slots), len(roots))
        for _ in range(depth):
            node_ids = children.take(
                2 * node_ids
                + (
                    matrix.take(row_offsets + node_cols.take(node_ids))
                    <= thresholds.take(node_ids)
                )
            )
        return field_values.take(node_ids).reshape(len(matrix), len(roots))

    def score_batch(vectors: pa.StructArray) -> np.ndarray:
        matrix = extract_slots(vectors, slots)
        return np.concatenate(
            [
                finalize(traverse_trees(matrix[i : i + block_size]))
                for i in range(0, len(matrix) or 1, block_size)
            ]
        )

    def score(vectors: pa.Array) -> pa.Array:
        batch_starts = range(0, len(vectors) or 1, batch_size)
        return _to_list_array(
            np.concatenate(
                [
                    score_batch(vectors.slice(start, batch_size))
                    for start in batch_starts
                ]
            )
        )

    return apply_arrow_udf(score, result, unwrap_udt(FEATURES))


@dataclass(frozen=True)
class BoostedTrees:
    """A boosted tree ensemble. A row's margin (log odds for a classifier) is ``base_score`` plus its leaf values."""

    base_score: float
    trees: Sequence[Tree]
    classifies: bool = False

    def predict(self, rows: DataFrame, name: str) -> DataFrame:
        """Add column ``name`` with the predicted value, or the probability of label 1 for a classifier."""
        margin = self.base_score + _build_leaf_column(
            self.trees, "leaf_value", lambda values: values.sum(axis=1), "double"
        )
        return rows.withColumn(name, logistic(margin) if self.classifies else margin)

    def leaves(self) -> Column:
        """Return the node index of the leaf that a row reaches in each tree."""
        return _build_leaf_column(self.trees, "left_node", np.asarray, "array<int>")

    def split_counts(self) -> Counter[int]:
        """Count the splits on each feature slot."""
        return Counter(
            slot
            for tree in self.trees
            for slot in tree["slot"][~is_leaf(tree)].tolist()
        )

    def node_table(self) -> DataFrame:
        """Return one row per ``tree_no`` (1-based) and ``node_no`` (0-based). Fields that do not apply are null."""
        nodes = np.concatenate(self.trees)
        sizes = [len(tree) for tree in self.trees]
        leaf_mask = np.concatenate([is_leaf(tree) for tree in self.trees])
        columns = {
            "tree_no": np.repeat(np.arange(1, len(sizes) + 1, dtype=np.int32), sizes),
            "node_no": np.concatenate(
                [np.arange(size, dtype=np.int32) for size in sizes]
            ),
            **{
                name: pa.array(
                    nodes[name].copy(), mask=leaf_mask != (name == "leaf_value")
                )
                for name in NODE_DTYPE.names
            },
            "base_score": np.full(len(nodes), self.base_score),
            "classifies": np.full(len(nodes), self.classifies),
        }
        return SparkSession.active().createDataFrame(pa.table(columns))

    @classmethod
    def from_node_table(cls, nodes_df: DataFrame) -> Self:
        table = nodes_df.toArrow().sort_by(
            [("tree_no", "ascending"), ("node_no", "ascending")]
        )
        nodes = np.empty(len(table), NODE_DTYPE)
        node_ids = table["node_no"]
        for name in NODE_DTYPE.names:
            nodes[name] = table[name].fill_null(
                node_ids if name.endswith("_node") else 0
            )
        trees = np.split(nodes, np.flatnonzero(node_ids.to_numpy() == 0)[1:])
        return cls(
            table["base_score"][0].as_py(), trees, table["classifies"][0].as_py()
        )

    def save(self, path: str) -> None:
        """Write the ``node_table`` as Parquet."""
        self.node_table().coalesce(1).write.parquet(path, mode="overwrite")


def latest_margins(models: Sequence[BoostedTrees], rounds: int) -> Column:
    """Return a row's margins after each of the last ``rounds`` boosting rounds, per model.

    All models must have the same number of trees. Round 0 is the base score alone.
    """
    base_scores = np.array([model.base_score for model in models])
    num_trees = len(models[0].trees)
    if not num_trees:
        return constant_array([[score] for score in base_scores], "array<double>")

    def accumulate_margins(values: np.ndarray) -> np.ndarray:
        per_model = values.reshape(len(values), len(base_scores), num_trees)
        return np.insert(per_model, 0, base_scores, axis=2).cumsum(axis=2)[
            :, :, -rounds:
        ]

    trees = [tree for model in models for tree in model.trees]
    return _build_leaf_column(
        trees, "leaf_value", accumulate_margins, "array<array<double>>"
    )
