"""Distributed top-k selection: first within each task, then across tasks."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, row_number, spark_partition_id

# Sentinel score for candidates excluded from ranking.
UNRANKED = np.iinfo(np.int64).min

# Merge partial results in batches of this many tasks first, so no key sends every task's rows to one partition.
_TASKS_PER_MERGE = 1000


class TopKAccumulator:
    """Tracks the ``k`` highest scores and their ids for each group. Ties are broken by ascending id."""

    def __init__(self, num_groups: int, k: int):
        self._scores = np.full((num_groups, k), UNRANKED)
        self._ids = np.zeros((num_groups, k), np.int64)

    @property
    def to_reach(self) -> np.ndarray:
        """The minimum score a candidate needs to enter each group's top k."""
        return np.maximum(self._scores[:, -1], UNRANKED + 1)

    def offer(self, groups: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Update the top k from a score matrix with a row per group and a column per id. Groups must be distinct."""
        k = self._scores.shape[1]
        has_candidates = scores.max(axis=1, initial=UNRANKED) >= self.to_reach[groups]
        groups = groups[has_candidates]
        scores = scores[has_candidates]
        thresholds = self.to_reach[groups]
        if len(ids) > k:
            thresholds = np.maximum(thresholds, np.partition(scores, -k, axis=1)[:, -k])
        rows, columns = np.nonzero(scores >= thresholds[:, None])
        self.offer_entries(groups[rows], ids[columns], scores[rows, columns])

    def offer_entries(
        self, groups: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        """Update the top k from (group, id, score) entries, sorting only those that beat their group's k-th entry."""
        k = self._scores.shape[1]
        kth_scores = self._scores[groups, -1]
        qualifies = (scores > kth_scores) | (
            (scores == kth_scores) & (ids < self._ids[groups, -1])
        )
        updated_groups, group_indices = np.unique(
            groups[qualifies], return_inverse=True
        )
        all_group_indices = np.concatenate(
            [np.repeat(np.arange(len(updated_groups)), k), group_indices]
        )
        all_scores = np.concatenate(
            [self._scores[updated_groups].ravel(), scores[qualifies]]
        )
        all_ids = np.concatenate([self._ids[updated_groups].ravel(), ids[qualifies]])
        order = np.lexsort([all_ids, ~all_scores, all_group_indices])
        top_indices = order[
            np.searchsorted(all_group_indices[order], np.arange(len(updated_groups)))[
                :, None
            ]
            + np.arange(k)
        ]
        self._scores[updated_groups], self._ids[updated_groups] = (
            all_scores[top_indices],
            all_ids[top_indices],
        )

    def entries(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the group, id and score of every top-k entry."""
        groups, positions = np.nonzero(self._scores > UNRANKED)
        return groups, self._ids[groups, positions], self._scores[groups, positions]


def merge_top_k(
    partial_top_k: DataFrame, keys: Sequence[str], id_column: str, k: int
) -> DataFrame:
    """Merge per-task results into the top ``k`` rows by ``score`` per ``keys`` group, with a 1-based ``rank``."""

    def select_top_k(df: DataFrame, *extra_keys: str) -> DataFrame:
        window = Window.partitionBy(*keys, *extra_keys).orderBy(
            desc("score"), id_column
        )
        return df.withColumn("rank", row_number().over(window)).where(col("rank") <= k)

    batched_df = partial_top_k.withColumn(
        "bundle", (spark_partition_id() / _TASKS_PER_MERGE).cast("int")
    )
    return select_top_k(select_top_k(batched_df, "bundle").drop("bundle"))
