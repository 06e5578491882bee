"""Partition sizing and row ordering for tree training."""

import math

from pyspark.sql import DataFrame

from cardscope.runtime.scratch import checkpoint

# MLlib stores one integer per feature per row, and a task shuffles three doubles per bin for each node it splits.
_BYTES_PER_CELL, _BYTES_PER_BIN = 4, 24
_SPLITS_PER_TREE = 64

_USUAL_ROWS = 25_000
_USUAL_BYTES = 64 << 20
_MOST_BYTES = 256 << 20

# Limits on the populated cells in one task's packed rows: minimum, minimum per histogram bin, and maximum.
_LEAST_CELLS = 1_000_000
_CELLS_PER_BIN = 100
_MOST_CELLS = 32_000_000
# Aggregating this many cells, across all fits, takes about as long as starting a Python task.
_CELLS_PER_START = 10_000_000
# Minimum cells to justify a subtree task, and maximum skew (subtree size relative to an even per-task share).
_LEAST_SUBTREE_CELLS, _UNEVENNESS = 4_000_000, 1.5

# Maximum rows per random forest task, and the lower bound on a forest's partition limit.
_FOREST_ROWS, _FEWEST_FOREST_TASKS = 400_000, 3


def estimate_partitions(rows: int, num_features: int, bins: int) -> int:
    """Estimate the partition count from the number of rows, features and total bins.

    Partitions exceed the default size when needed to keep their data larger than the histograms they shuffle
    per tree. The estimate depends only on the data, because row sampling depends on partitioning and models must
    be reproducible across clusters.
    """
    row_bytes = _BYTES_PER_CELL * max(num_features, 1)
    histogram_bytes = _BYTES_PER_BIN * bins * _SPLITS_PER_TREE
    task_bytes = max(
        min(_USUAL_ROWS * row_bytes, _USUAL_BYTES), min(histogram_bytes, _MOST_BYTES)
    )
    return max(1, math.ceil(rows * row_bytes / task_bytes))


def estimate_packed_partitions(
    stored: int, cells: int, bins: int, fits: int, cores: int
) -> int:
    """Estimate a task count that evenly distributes the ``stored`` partitions once their populated ``cells`` are packed.

    Each task sends its own histograms, so the count exceeds ``cores`` only when the per-task memory limit requires it.
    """
    min_task_cells = max(
        _LEAST_CELLS,
        _CELLS_PER_START // fits,
        min(_CELLS_PER_BIN * bins, _MOST_CELLS // 4),
    )
    max_useful_tasks = math.ceil(cells / min_task_cells)
    tasks = max(1, min(cores, max_useful_tasks), math.ceil(cells / _MOST_CELLS))
    if tasks > cores:
        tasks = cores * math.ceil(tasks / cores)
    return math.ceil(stored / math.ceil(stored / tasks))


def max_subtree_rows(
    table_rows: int, level_rows: float, row_cells: float, tasks: int
) -> float:
    """Return the maximum rows in a node whose subtree is built in one task, limited by memory and skew.

    ``level_rows`` is the number of rows, across all fits, in nodes that are still being split.
    """
    return min(
        _MOST_CELLS / row_cells, _UNEVENNESS * max(table_rows, level_rows) / tasks
    )


def estimate_subtree_tasks(cells: float, cores: int) -> int:
    """Estimate the task count for building subtrees from their total number of populated ``cells``."""
    waves = math.ceil(cells / (cores * _MOST_CELLS))
    return min(cores * waves, math.ceil(cells / _LEAST_SUBTREE_CELLS))


def max_forest_partitions(rows: int, num_features: int, trees: int) -> int:
    """Return the maximum partition count for training a random forest.

    Each task shuffles one histogram per node of every tree, regardless of its row count. MLlib also stores one
    integer per tree for every row.
    """
    rows_per_task = min(
        _FOREST_ROWS,
        math.ceil(_MOST_BYTES / (_BYTES_PER_CELL * (num_features + trees))),
    )
    return max(_FEWEST_FOREST_TASKS, math.ceil(rows / rows_per_task))


def checkpoint_sorted(rows: DataFrame, partitions: int) -> DataFrame:
    """Repartition and sort by ``card_id``, then checkpoint, so that sampling is deterministic across task retries."""
    return checkpoint(
        rows.repartition(partitions, "card_id").sortWithinPartitions("card_id")
    )
