"""Parquet storage for per-card sparse feature vectors, compatible with MLlib's ``VectorUDT``."""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_remove,
    array_size,
    arrays_zip,
    coalesce,
    col,
    concat,
    inline,
    lit,
    raise_error,
    struct,
    transform,
    unwrap_udt,
    when,
)
from pyspark.sql.types import StructField, StructType

from cardscope.runtime.workers import map_batches

VECTOR_COLUMN = "vector"
_MAX_VECTOR_SIZE = 2**31 - 1


def sparse_vector(size: Column, indices: Column, values: Column) -> Column:
    """Build an MLlib sparse vector struct from ascending indices and their values. Null arrays become empty."""
    size_error = raise_error(f"an MLlib vector holds at most {_MAX_VECTOR_SIZE} slots")
    return struct(
        lit(0).cast("tinyint").alias("type"),
        when(size <= _MAX_VECTOR_SIZE, size)
        .otherwise(size_error)
        .cast("int")
        .alias("size"),
        coalesce(indices, array()).cast("array<int>").alias("indices"),
        coalesce(values, array()).alias("values"),
    ).alias(VECTOR_COLUMN)


def _extend_vector(extra_size: Column, indices: Column, values: Column) -> Column:
    vector = col(VECTOR_COLUMN)
    base_size = vector["size"].cast("bigint")
    shifted_indices = transform(indices, lambda index: base_size + index)
    return sparse_vector(
        base_size + extra_size,
        concat(vector["indices"], shifted_indices),
        concat(vector["values"], values),
    )


def _find_group_starts(keys: pa.Array) -> np.ndarray:
    """Return the start index of each run of equal keys."""
    return np.flatnonzero(
        np.diff(pc.dictionary_encode(keys, "encode").indices.to_numpy(), prepend=-1)
    )


def _collect_batch_entries(kept: int, batch: pa.RecordBatch) -> pa.RecordBatch:
    """Aggregate to one row per key. Expects ``kept`` passthrough columns, key first, then slot/value column pairs."""
    group_starts = _find_group_starts(batch.column(0))
    entry_columns = batch.columns[kept:]
    indices, values = (
        np.column_stack(
            [column.fill_null(-1).to_numpy() for column in entry_columns[i::2]]
        )
        for i in (0, 1)
    )
    valid_positions = np.flatnonzero((indices >= 0) & (values > 0))
    offsets = np.append(
        valid_positions.searchsorted(group_starts * indices.shape[1]),
        len(valid_positions),
    )
    sort_keys = np.repeat(
        np.arange(len(group_starts)) * (indices.max() + 1), np.diff(offsets)
    ) + indices.take(valid_positions)
    valid_positions = valid_positions[sort_keys.argsort()]
    list_arrays = [
        pa.ListArray.from_arrays(offsets, matrix.take(valid_positions))
        for matrix in (indices, values)
    ]
    passthrough = batch.select(range(kept)).take(group_starts)
    return pa.record_batch(
        [*passthrough.columns, *list_arrays],
        [*passthrough.column_names, "slot", "value"],
    )


def _iter_collected_batches(
    kept: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Aggregate batches by key, buffering each batch's last group because it may continue in the next batch."""
    pending = []
    for batch in filter(len, batches):
        last_group_start = int(_find_group_starts(batch.column(0))[-1])
        if last_group_start or (
            pending and pending[-1].column(0)[-1] != batch.column(0)[0]
        ):
            yield _collect_batch_entries(
                kept, pa.concat_batches([*pending, batch.slice(0, last_group_start)])
            )
            pending = []
        pending.append(batch.slice(last_group_start))
    if pending:
        yield _collect_batch_entries(kept, pa.concat_batches(pending))


def collect_sparse_entries(
    df: DataFrame,
    key: str,
    extra_columns: Sequence[str],
    indices: Sequence[Column],
    values: Sequence[Column],
) -> DataFrame:
    """Return one row per ``key`` with its ``extra_columns`` and its ``slot`` and ``value`` arrays, sorted by index.

    ``df`` must be partitioned by key. Each row contributes an entry for every non-null index in ``indices`` whose
    corresponding value in ``values`` is positive. Entries are never exploded into separate rows.
    """
    passthrough_columns = [key, *extra_columns]
    entry_columns = []
    for i, (index, value) in enumerate(zip(indices, values, strict=True)):
        entry_columns += [
            index.cast("bigint").alias(f"_slot_{i}"),
            value.cast("double").alias(f"_value_{i}"),
        ]
    schema = f"{df.select(passthrough_columns).schema.toNullable().toDDL()}, slot array<bigint>, value array<double>"
    sorted_df = df.sortWithinPartitions(key).select(
        *passthrough_columns, *entry_columns
    )
    return map_batches(
        sorted_df, partial(_iter_collected_batches, len(passthrough_columns)), schema
    )


def append_dense_features(array_column: str) -> Column:
    """Append an array column, which must not contain nulls, to the stored ``sparse_vector`` column."""
    nonzero_indices = array_compact(
        transform(array_column, lambda value, index: when(value != 0, index))
    )
    return _extend_vector(
        array_size(array_column), nonzero_indices, array_remove(array_column, 0.0)
    )


def append_sparse_features(sparse_column: str) -> Column:
    """Append a column of sparse MLlib vectors to the stored ``sparse_vector`` column."""
    return _extend_vector(
        *(unwrap_udt(sparse_column)[field] for field in ("size", "indices", "values"))
    )


def read_vectors(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table, loading its ``sparse_vector`` column, if present, as an MLlib vector."""
    file_schema = spark.read.parquet(path).schema
    fields = [
        (
            StructField(VECTOR_COLUMN, VectorUDT())
            if field.name == VECTOR_COLUMN
            else field
        )
        for field in file_schema
    ]
    return spark.read.schema(StructType(fields)).parquet(path)


def explode_vector_entries(vectors: DataFrame) -> DataFrame:
    """Explode a stored ``sparse_vector`` column into one row per entry, with ``slot`` and ``value`` columns."""
    entries = inline(
        arrays_zip(f"{VECTOR_COLUMN}.indices", f"{VECTOR_COLUMN}.values")
    ).alias("slot", "value")
    return vectors.select(*vectors.drop(VECTOR_COLUMN).columns, entries).withColumn(
        "slot", col("slot").cast("bigint")
    )
