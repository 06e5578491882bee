"""Sorted scans of each key's values, for tables with too many cells to shuffle as individual rows.

Tasks pack their cells into sorted runs, which store the key and each distinct value once. A key's values are
range-partitioned into buckets (the ``piece`` column), and Spark sorts the runs by key and bucket, so a task merges
only one bucket at a time. The bucket boundaries (``cuts``) are estimated from a sample. They only affect how the work
is divided: all cells are read, and results are exact for any boundaries.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import partial
from itertools import chain, groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    collect_list,
    expr,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cardscope.operators.partitioning import tasks_for
from cardscope.runtime.settings import SHUFFLE_PARTITIONS, TASK_ROWS
from cardscope.runtime.workers import map_batches

_SAMPLES_PER_BUCKET = 64
# Approximate number of packed cells that use as much memory as a typical row.
_CELLS_PER_ROW = 8
# Header runs sort first and hold only metadata: the cell counts and the digest.
_HEADER_BUCKET = -1
_RUN_COLUMN_TYPES = {
    "piece": "int",
    "values": "binary",
    "lengths": "binary",
    "tags": "binary",
}


class Piece(NamedTuple):
    """One bucket of a key's cells, with its distinct ``values`` in ascending order.

    ``places``, ``tags`` and ``counts`` are parallel arrays of indices into ``values``, tags and cell counts.
    """

    values: np.ndarray
    places: np.ndarray
    tags: np.ndarray
    counts: np.ndarray

    @classmethod
    def of_one_value(cls, value: float, counts: np.ndarray) -> "Piece":
        return cls(
            np.array([value]),
            np.zeros(len(counts), int),
            np.arange(len(counts)),
            counts,
        )


class SortedCells(NamedTuple):
    """A ``key`` with its total cell ``count``, its count of cells with tag 0, and its ``pieces`` in ascending order.

    ``digest`` is the XOR of the digests of its ``ColumnChunk``s.
    """

    key: object
    count: int
    with_tag_zero: int
    pieces: Iterator[Piece]
    digest: int = 0


class ColumnChunk(NamedTuple):
    """One record batch's ``values`` for the column identified by ``key``, with their ``tags`` and optional ``digest``."""

    key: int
    values: np.ndarray
    tags: np.ndarray
    digest: int = 0


_ColumnExtractor = Callable[[pa.RecordBatch], Iterable[ColumnChunk]]


def _split_into_sorted_runs(
    values: np.ndarray, tags: np.ndarray, cuts: Sequence[float], digest: int = 0
) -> Iterator[tuple]:
    """Yield a header run, then one sorted, run-length encoded run per non-empty bucket.

    Odd-numbered buckets hold the boundary values themselves, which isolates each heavy hitter in its own bucket.
    """
    yield _HEADER_BUCKET, np.int64(digest).tobytes(), np.array(
        [len(tags), np.sum(tags == 0)], np.int32
    ).tobytes(), b""
    distinct, lengths = np.unique(values + 0.0, return_counts=True)
    tags = tags[values.argsort()]
    offsets = np.append(0, lengths.cumsum())
    cuts = np.unique([0.0, *cuts])
    buckets = cuts.searchsorted(distinct) + cuts.searchsorted(distinct, "right")
    for start, end in pairwise(
        [*np.flatnonzero(np.diff(buckets, prepend=-1)), len(buckets)]
    ):
        arrays = (
            distinct[start:end],
            lengths[start:end].astype(np.int32),
            tags[offsets[start] : offsets[end]],
        )
        yield buckets[start], *(array.tobytes() for array in arrays)


def _pack_cell_runs(
    cuts: Mapping, tags: int, limit: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def pack(buffered: list[pa.RecordBatch]) -> pa.RecordBatch:
        keys, values, cell_tags = pa.concat_batches(buffered).columns
        keys, is_valid = keys.dictionary_encode("encode"), np.asarray(values.is_valid())
        codes = keys.indices.to_numpy().astype(np.min_scalar_type(len(keys.dictionary)))
        values, cell_tags = np.asarray(values), cell_tags.fill_null(
            0
        ).to_numpy().astype(np.min_scalar_type(tags))
        indices_per_key = (
            indices[is_valid[indices]]
            for indices in np.split(
                codes.argsort(kind="stable"), np.bincount(codes).cumsum()[:-1]
            )
        )
        runs = (
            (code, *run)
            for code, (key, indices) in enumerate(
                zip(keys.dictionary.to_pylist(), indices_per_key)
            )
            for run in _split_into_sorted_runs(
                values[indices], cell_tags[indices], cuts.get(key, ())
            )
        )
        run_key_codes, buckets, *payloads = zip(*runs)
        columns = [
            keys.dictionary.take(list(run_key_codes)),
            pa.array(buckets, pa.int32()),
            *map(pa.array, payloads),
        ]
        return pa.record_batch(columns, names=["key", *_RUN_COLUMN_TYPES])

    buffered, row_count = [], 0
    for batch in filter(len, batches):
        buffered.append(batch)
        if (row_count := row_count + len(batch)) >= limit:
            yield pack(buffered)
            buffered, row_count = [], 0
    if buffered:
        yield pack(buffered)


def _pack_column_runs(
    columns: _ColumnExtractor,
    cuts: Mapping,
    tags: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        runs = [
            (key, *run)
            for key, values, cell_tags, digest in columns(batch)
            if len(values)
            for run in _split_into_sorted_runs(
                values,
                cell_tags.astype(np.min_scalar_type(tags)),
                cuts.get(key, ()),
                digest,
            )
        ]
        if runs:
            keys, buckets, *payloads = zip(*runs)
            id_arrays = [pa.array(ids, pa.int32()) for ids in (keys, buckets)]
            yield pa.record_batch(
                [*id_arrays, *map(pa.array, payloads)],
                names=["key", *_RUN_COLUMN_TYPES],
            )


def _merge_runs(bucket: int, runs: Iterable[dict], tags: int) -> Piece:
    dtypes = {"values": float, "lengths": np.int32, "tags": np.min_scalar_type(tags)}
    unpacked = (
        [np.frombuffer(run[name], dtype) for name, dtype in dtypes.items()]
        for run in runs
    )
    if bucket % 2:
        counts = np.zeros(tags, int)
        for (value,), _, cell_tags in unpacked:
            np.add.at(counts, cell_tags, 1)
        return Piece.of_one_value(value, counts)
    values, lengths, cell_tags = map(np.concatenate, zip(*unpacked))
    distinct, value_indices = np.unique(values, return_inverse=True)
    return Piece(
        distinct,
        value_indices.repeat(lengths),
        cell_tags.astype(int),
        np.ones(len(cell_tags), int),
    )


def _scan_batches(
    scan: Callable, tags: int, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator:
    for key, runs in groupby(
        (run for batch in batches for run in batch.to_pylist()), itemgetter("key")
    ):
        runs_by_bucket = groupby(runs, itemgetter("piece"))
        counts, digest = np.zeros(2, int), 0
        for header in next(runs_by_bucket)[1]:
            counts += np.frombuffer(header["lengths"], np.int32)
            digest ^= np.frombuffer(header["values"], np.int64).item()
        cells = SortedCells(
            key,
            *counts.tolist(),
            (
                _merge_runs(bucket, bucket_runs, tags)
                for bucket, bucket_runs in runs_by_bucket
            ),
            digest,
        )
        yield pa.RecordBatch.from_pylist(
            [dict(zip(schema.names, row)) for row in scan(cells)], schema
        )


def scan_sorted_cells(
    cells_df: DataFrame,
    tags: int,
    scan: Callable[[SortedCells], Iterable[Sequence]],
    schema: str,
    sampler: Callable[[float], DataFrame] | None = None,
) -> DataFrame:
    """Apply ``scan`` to each key's sorted cells and return the resulting rows.

    ``cells_df`` has three columns: a key, a numeric value and a tag in ``range(tags)``. A row with a null value does
    not count as a cell, but its key is still scanned. No bucket contains both negative and positive values.
    Pass ``sampler`` if an approximate fraction of the cells can be sampled more cheaply than by computing them all.
    """
    spark = cells_df.sparkSession
    limit = TASK_ROWS.of(cells_df.sparkSession)
    stride = min(_SAMPLES_PER_BUCKET, limit)
    sample_df = (
        sampler(stride / limit) if sampler else cells_df.sample(stride / limit, seed=0)
    )
    cells_df, sample_df = (
        df.toDF("key", "value", "tag").withColumn("value", col("value").cast("double"))
        for df in (cells_df, sample_df)
    )
    cuts_expr = expr(
        f"filter(sort_array(collect_list(value)), (x, i) -> (i + 1) % {stride} = 0)"
    )
    key_stats_df = sample_df.groupBy("key").agg(
        F.count("*").alias("count"), cuts_expr.alias("cuts")
    )
    large_key_cuts = collect_list(when(array_size("cuts") > 0, struct("key", "cuts")))
    sample_count, cuts = key_stats_df.agg(
        zeroifnull(F.sum("count")), large_key_cuts
    ).first()

    run_schema = ", ".join(
        map(" ".join, chain(cells_df.dtypes[:1], _RUN_COLUMN_TYPES.items()))
    )
    runs_df = map_batches(
        cells_df, partial(_pack_cell_runs, dict(cuts), tags, limit), run_schema
    )
    return _scan_runs(runs_df, sample_count * limit // stride, tags, scan, schema)


def scan_sorted_columns(
    df: DataFrame,
    shape: tuple[int, int],
    columns: _ColumnExtractor,
    tags: int,
    scan: Callable[[SortedCells], Iterable[Sequence]],
    schema: str,
) -> DataFrame:
    """Scan each column of a table of the given ``shape`` like ``scan_sorted_cells``, without unpivoting it.

    ``columns`` splits a record batch into column chunks. Columns with no values are skipped.
    """
    (row_count, column_count), limit, cuts = shape, TASK_ROWS.of(df.sparkSession), {}
    stride = min(_SAMPLES_PER_BUCKET, limit)
    if row_count > limit and len(
        sample_table := df.sample(stride / limit, seed=0).toArrow()
    ):
        chunks = columns(pa.concat_batches(sample_table.to_batches()))
        cuts = {
            chunk.key: np.sort(chunk.values)[stride - 1 :: stride].tolist()
            for chunk in chunks
        }
    run_schema = ", ".join(map(" ".join, {"key": "int", **_RUN_COLUMN_TYPES}.items()))
    runs_df = map_batches(
        df, partial(_pack_column_runs, columns, cuts, tags), run_schema
    )
    return _scan_runs(runs_df, row_count * column_count, tags, scan, schema)


def _scan_runs(
    runs_df: DataFrame, cell_count: int, tags: int, scan: Callable, schema: str
) -> DataFrame:
    spark = runs_df.sparkSession
    num_partitions = max(
        SHUFFLE_PARTITIONS.of(spark), tasks_for(spark, cell_count // _CELLS_PER_ROW)
    )
    sorted_df = runs_df.repartition(num_partitions, "key").sortWithinPartitions(
        "key", "piece"
    )
    return map_batches(
        sorted_df,
        partial(_scan_batches, scan, tags, to_arrow_schema(StructType.fromDDL(schema))),
        schema,
    )
