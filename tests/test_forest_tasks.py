"""Test how random forest training rows are partitioned across tasks. All data is synthetic."""

import pytest

from cardscope.learning import layout


class FitReachedError(Exception):
    """Raised to abort a job at its first fit, reporting the partition and row counts of the training data."""


def test_forest_partition_count_scales_with_table_size():
    assert [
        layout.max_forest_partitions(num_rows, 36, 20)
        for num_rows in (4_000_000, 40_000_000)
    ] == [10, 100]
    assert layout.max_forest_partitions(4_000_000, 300, 81) == 23
