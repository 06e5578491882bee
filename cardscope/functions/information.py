"""Maximal information coefficient (MIC) of a small joint histogram.

Follows the equicharacteristic estimator of Reshef et al., "Measuring Dependence Powerfully and
Equitably" (2016).
"""

from typing import NamedTuple

import numpy as np

# Approximate number of candidate split points per bin on the optimised axis of a grid.
_CANDIDATES_PER_BIN = 8
_MAX_CELLS_PER_BATCH = 1 << 22


class Grid(NamedTuple):
    """A grid's normalised mutual information and the start index of each row and column bin after the first."""

    score: float
    row_starts: list[int]
    column_starts: list[int]


def _weighted_entropy(counts: np.ndarray) -> np.ndarray:
    """Return the entropy along the last axis, in nats, multiplied by the total count."""

    def x_log_x(x: np.ndarray) -> np.ndarray:
        return x * np.log(np.maximum(x, 1))

    return x_log_x(counts.sum(axis=-1)) - x_log_x(counts).sum(axis=-1)


def _equal_frequency_starts(counts: np.ndarray, max_bins: int) -> np.ndarray:
    """Return the start indices of up to ``max_bins`` approximately equal-frequency bins."""
    bin_ids = ((counts.cumsum() - counts / 2) * max_bins / counts.sum()).astype(int)
    return np.flatnonzero(np.diff(bin_ids, prepend=-1))


def optimize_row_splits(
    histogram: np.ndarray, max_bins: int
) -> list[tuple[float, list[int]]]:
    """Return the maximum mutual information with the columns, and its split points, for 2 to ``max_bins`` row bins."""
    num_rows, total = len(histogram), histogram.sum()
    prefix_sums = np.vstack([np.zeros(histogram.shape[1]), histogram.cumsum(axis=0)])
    intervals = np.array(np.triu_indices(num_rows + 1, 1))
    bin_cost = np.full((num_rows + 1, num_rows + 1), np.inf)
    for begin, end in np.array_split(
        intervals, 1 + num_rows * histogram.size // _MAX_CELLS_PER_BATCH, axis=1
    ):
        bin_cost[begin, end] = _weighted_entropy(prefix_sums[end] - prefix_sums[begin])

    min_cost = bin_cost[0]
    backpointers = []
    results = []
    for _ in range(2, min(max_bins, num_rows) + 1):
        candidate_costs = min_cost[:, None] + bin_cost
        backpointers.append(candidate_costs.argmin(axis=0))
        min_cost = candidate_costs.min(axis=0)
        starts = [num_rows]
        for previous_start in reversed(backpointers):
            starts.insert(0, int(previous_start[starts[0]]))
        results.append(
            ((bin_cost[0, num_rows] - min_cost[num_rows]) / total, starts[:-1])
        )
    return results


def _best_grid_with_equal_frequency_columns(
    histogram: np.ndarray, max_cells: int
) -> Grid:
    best_grid, seen = Grid(0.0, [], []), set()
    max_columns = min(max_cells // 2, histogram.shape[1])
    for num_columns in np.geomspace(
        2, max_columns, 3 * max_columns.bit_length()
    ).round():
        starts = _equal_frequency_starts(histogram.sum(axis=0), num_columns)
        if len(starts) < 2 or starts.tobytes() in seen:
            continue
        seen.add(starts.tobytes())
        max_rows = min(len(starts), max_cells // len(starts))
        candidates = _equal_frequency_starts(
            histogram.sum(axis=1), _CANDIDATES_PER_BIN * max(max_rows, 4)
        )
        rebinned = np.add.reduceat(
            np.add.reduceat(histogram, starts, axis=1), candidates
        )
        for mutual_info, splits in optimize_row_splits(rebinned, max_rows):
            score = min(float(mutual_info / np.log(len(splits) + 1)), 1.0)
            if score > best_grid.score + 1e-12:
                best_grid = Grid(
                    score, candidates[splits].tolist(), starts[1:].tolist()
                )
    return best_grid


def maximal_information(histogram: np.ndarray, max_cells: int) -> Grid:
    """Find the highest-scoring grid with at most ``max_cells`` cells.

    The longer axis uses equal-frequency bins, and the shorter axis is optimised.
    """
    grid = _best_grid_with_equal_frequency_columns(histogram, max_cells)
    transposed = _best_grid_with_equal_frequency_columns(histogram.T, max_cells)
    return (
        grid
        if grid.score >= transposed.score
        else Grid(transposed.score, transposed.column_starts, transposed.row_starts)
    )
