"""Test the maximal information coefficient against brute-force grid search on synthetic data."""

import json
import math
import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import array_shapes, arrays

from cardscope.functions.information import optimize_row_splits, maximal_information

histograms = arrays(
    float,
    array_shapes(min_dims=2, max_dims=2, min_side=2, max_side=7),
    elements=st.integers(0, 9),
)
deterministic = settings(derandomize=True, database=None, deadline=None)


def mutual_information(histogram, row_splits, column_splits):
    joint = (
        np.add.reduceat(
            np.add.reduceat(histogram, [0, *row_splits]), [0, *column_splits], axis=1
        )
        / histogram.sum()
    )
    marginal_product = np.outer(joint.sum(axis=1), joint.sum(axis=0))
    return np.sum(
        joint[joint > 0] * np.log(joint[joint > 0] / marginal_product[joint > 0])
    )


@deterministic
@given(histograms.filter(np.any))
def test_row_splits_match_brute_force_optimum(histogram):
    num_rows = len(histogram)
    column_splits = range(1, histogram.shape[1])
    for count, (information, row_splits) in enumerate(
        optimize_row_splits(histogram, num_rows), 1
    ):
        best = max(
            mutual_information(histogram, splits, column_splits)
            for splits in combinations(range(1, num_rows), count)
        )
        assert information == pytest.approx(best, abs=1e-12)
        assert mutual_information(
            histogram, row_splits, column_splits
        ) == pytest.approx(best, abs=1e-12)


@deterministic
@given(histograms.map(lambda counts: counts + 1), st.integers(4, 30))
def test_returned_grid_respects_cell_limit_and_matches_score(histogram, max_cells):
    score, row_splits, column_splits = maximal_information(histogram, max_cells)
    grid_shape = len(row_splits) + 1, len(column_splits) + 1
    assert 0 <= score <= 1
    assert math.prod(grid_shape) <= max_cells
    information = mutual_information(histogram, row_splits, column_splits)
    assert score * math.log(min(grid_shape)) == pytest.approx(information, abs=1e-12)
