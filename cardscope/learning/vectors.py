"""Feature vector utilities. Learners read a ``features`` vector column and a ``label`` column."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    avg,
    col,
    isnan,
    transform,
    unwrap_udt,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type

from cardscope.functions.arithmetic import clip
from cardscope.operators.matrix import RUNS, START, VALUES, FeatureMatrix
from cardscope.runtime.workers import apply_arrow_udf

FEATURES, LABEL = "features", "label"

# Vectors with at most this many slots are treated as dense when sizing partitions.
_MAX_NARROW_SLOTS = 10_000
# Cost of a sparse entry in dense slots: it stores an index as well as a value, and is slower to process.
_SLOTS_PER_ENTRY = 16


class SentinelValues(NamedTuple):
    """Finite replacements for infinities and nulls, which MLlib trees reject.

    Trees only compare values, so the replacements preserve ordering: infinities map to the two extremes, and nulls
    sort below everything else, where a split can isolate them.
    """

    extreme: float = 1e30
    missing: float = -1e31


def build_sparse_vectors(
    width: int, offsets: np.ndarray, slots: np.ndarray, values: np.ndarray
) -> pa.StructArray:
    """Build MLlib sparse vectors from CSR arrays, where ``offsets`` delimits each vector's ``slots`` and ``values``."""
    entries = [pa.ListArray.from_arrays(offsets, array) for array in (slots, values)]
    header = [
        np.zeros(len(offsets) - 1, np.int8),
        np.full(len(offsets) - 1, width, np.int32),
    ]
    vector_type = to_arrow_type(VectorUDT.sqlType())
    return pa.StructArray.from_arrays([*header, *entries], vector_type.names).cast(
        vector_type
    )


def _list_offsets(lists: pa.ListArray) -> np.ndarray:
    return np.append(0, lists.value_lengths().fill_null(0).to_numpy().cumsum())


def _runs_to_sparse_vectors(
    width: int, sentinels: SentinelValues, row_runs: pa.ListArray
) -> pa.StructArray:
    runs = row_runs.flatten()
    run_offsets = _list_offsets(runs.field(VALUES))
    values = runs.field(VALUES).flatten().to_numpy(zero_copy_only=False)
    nonzero_idx = np.flatnonzero(values != 0)
    slots = nonzero_idx + np.repeat(
        runs.field(START).to_numpy() - run_offsets[:-1],
        np.diff(nonzero_idx.searchsorted(run_offsets)),
    )
    finite_values = np.nan_to_num(
        values[nonzero_idx].clip(-sentinels.extreme, sentinels.extreme),
        nan=sentinels.missing,
    )
    return build_sparse_vectors(
        width,
        nonzero_idx.searchsorted(run_offsets[_list_offsets(row_runs)]),
        slots,
        finite_values,
    )


def to_mllib_vectors(
    features: FeatureMatrix, sentinels: SentinelValues = SentinelValues()
) -> DataFrame:
    """Return the matrix rows with ``features`` as an MLlib vector. A compact matrix's runs become sparse vectors."""
    if features.compact is not None:
        width = len(features.names)
        vector = apply_arrow_udf(
            lambda runs: _runs_to_sparse_vectors(width, sentinels, runs),
            VectorUDT(),
            col(RUNS),
        )
        return features.compact.withColumn(FEATURES, vector).drop(RUNS)
    extreme, missing = sentinels

    def to_finite(value: Column) -> Column:
        return when(value.isNull() | isnan(value), missing).otherwise(
            clip(value, -extreme, extreme)
        )

    return features.rows.withColumn(
        FEATURES, array_to_vector(transform(VALUES, to_finite))
    ).drop(VALUES)


def get_vector_width(rows: DataFrame) -> int:
    """Return the length of the ``features`` vectors, or 0 for an empty DataFrame."""
    first_row = rows.select(FEATURES).first()
    return len(first_row[FEATURES]) if first_row else 0


def estimate_stored_width(rows: DataFrame, width: int) -> int:
    """Estimate the average size of ``features`` in dense slots, capped at ``width``. Wide vectors require a scan."""
    if width <= _MAX_NARROW_SLOTS:
        return width
    (avg_entries,) = rows.agg(avg(array_size(unwrap_udt(FEATURES)["values"]))).first()
    return min(
        width, max(_MAX_NARROW_SLOTS, round(_SLOTS_PER_ENTRY * (avg_entries or 0)))
    )


def _extract_dense_slots(
    vectors: pa.StructArray, slots: np.ndarray
) -> np.ndarray | None:
    """Return the values in ``slots`` if all vectors are dense, of equal length and long enough, otherwise None."""
    value_lists = vectors.field("values")
    if not len(vectors) or vectors.field("indices").null_count < len(vectors):
        return None
    lengths = value_lists.value_lengths().to_numpy()
    if lengths.min() < lengths.max() or lengths[0] <= slots.max(initial=0):
        return None
    return (
        value_lists.flatten().to_numpy().reshape(len(vectors), -1).take(slots, axis=1)
    )


def extract_slots(vectors: pa.StructArray, slots: np.ndarray) -> np.ndarray:
    """Return a dense matrix with one row per vector and one column per slot. ``slots`` must be in ascending order."""
    if (matrix := _extract_dense_slots(vectors, slots)) is None:
        matrix, (rows, cols, values) = np.zeros(
            (len(vectors), len(slots))
        ), stored_cells(vectors, slots)
        matrix[rows, cols] = values
    return matrix


def stored_cells(
    vectors: pa.StructArray, slots: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the non-zero entries in the ascending ``slots`` as COO arrays: row, index into ``slots``, and value."""
    indices = vectors.field("indices")
    value_lists = vectors.field("values")
    offsets = np.append(0, value_lists.value_lengths().to_numpy().cumsum())
    values = value_lists.flatten().to_numpy()
    nonzero_idx = np.flatnonzero(values != 0)
    row_idx = np.repeat(
        np.arange(len(vectors)), np.diff(nonzero_idx.searchsorted(offsets))
    )
    slot_idx = nonzero_idx - offsets[row_idx]
    if indices.null_count < len(indices):
        lengths = indices.value_lengths().fill_null(0).to_numpy()
        is_sparse = np.asarray(indices.is_valid())[row_idx]
        slot_idx[is_sparse] = indices.flatten().to_numpy()[
            (slot_idx + (lengths.cumsum() - lengths)[row_idx])[is_sparse]
        ]
    slot_to_col = np.full(slots.max(initial=0) + 2, -1, np.int32)
    slot_to_col[slots] = np.arange(len(slots))
    col_idx = slot_to_col.take(slot_idx, mode="clip")
    selected = np.flatnonzero(col_idx >= 0)
    return row_idx[selected], col_idx[selected], values[nonzero_idx[selected]]
