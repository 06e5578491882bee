"""Exact inner-product search over labelled integer vectors stored in Hilbert-ordered Parquet blocks.

The Hilbert curve preserves locality, so a block's zone map (the min and max of each dimension) is a tight bounding
box. Interval arithmetic on that box bounds the scores of all its rows for a query. A search returns the top rows
within each score range, called a window, and prunes blocks whose bounds overlap none of its windows.

In high dimensions the boxes are wide and prune little. Zone maps therefore also cover the labels, and each
frequent label is clustered on its own curve, so that a search within one label skips the blocks of other labels.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    avg,
    col,
    posexplode,
    spark_partition_id,
    stddev_pop,
    when,
)

from cardscope.llm.arrays import to_list_array, run_indices
from cardscope.llm.hilbert import hilbert_keys
from cardscope.llm.ranking import UNRANKED, TopKAccumulator, merge_top_k
from cardscope.operators.bounded import collect_if_small
from cardscope.runtime.scratch import materialize
from cardscope.runtime.workers import apply_arrow_udf, map_batches

# The Hilbert grid has 2^bits cells per dimension and spans this many standard deviations on either side of the mean.
_GRID_BITS, _GRID_REACH = 4, 2.5
# A label is frequent if it fills a block and covers at least 1 / _MAX_CURVES of the rows, which caps the number of such labels.
_MAX_CURVES = 1000
_CELLS_PER_FILE = 1 << 25
_MAX_SCORES_PER_BATCH = 1 << 21
# Maximum number of block ids pushed down to the Parquet reader. Above this, only file-level pruning applies.
_MOST_LISTED_BLOCKS = 10_000
_EXACT_IN_DOUBLES, _LARGEST_SCORE = 2**53, 2**62

_BLOCK_SCHEMA = """block bigint, low array<bigint>, high array<bigint>, least_label bigint, greatest_label bigint,
             ids array<bigint>, labels array<bigint>, marks array<boolean>, components array<bigint>"""
_ZONE_MAP_COLUMNS = ("block", "low", "high", "least_label", "greatest_label")


def as_matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Convert vectors to a matrix with one row each, right-padding shorter vectors with zeros."""
    matrix = np.zeros((len(vectors), width), np.int64)
    matrix[np.arange(width) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten().to_numpy()
    )
    return matrix


def inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute exact pairwise inner products of the rows of ``left`` and ``right``, using doubles when lossless."""
    if (
        int(np.abs(left).max(initial=0))
        * int(np.abs(right).max(initial=0))
        * left.shape[1]
        < _EXACT_IN_DOUBLES
    ):
        return (left.astype(float) @ right.T.astype(float)).astype(np.int64)
    return left @ right.T


def iter_block_records(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Yield each stored block as a dict keyed by column name, with list columns as NumPy arrays."""
    for batch in batches:
        for row in batch.to_struct_array():
            yield {
                name: (
                    np.asarray(value.values)
                    if isinstance(value, pa.ListScalar)
                    else value.as_py()
                )
                for name, value in row.items()
            }


class RangeQueries(NamedTuple):
    """Queries with ``ids``, ``labels`` and ``vectors``, and score windows that each belong to one ``query``.

    A window matches rows scoring from ``lowest`` to ``highest`` inclusive. If ``same_label`` is set, rows must have the
    query's label and a different id; otherwise they must have a different label.
    """

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    query: np.ndarray
    lowest: np.ndarray
    highest: np.ndarray
    same_label: bool

    def reaching(
        self, zone_map: dict, min_scores: np.ndarray | int = UNRANKED
    ) -> np.ndarray:
        """Return the indices of windows that, given the block's zone map, could match a row scoring at least ``min_scores``."""
        corners = np.stack([zone_map["low"], zone_map["high"]])
        positive = self.vectors.clip(min=0)
        negative = self.vectors.clip(max=0)
        lower_bounds, upper_bounds = (
            inner_products(positive, corners) + inner_products(negative, corners[::-1])
        )[self.query].T
        if self.same_label:
            label_may_match = (zone_map["least_label"] <= self.labels) & (
                self.labels <= zone_map["greatest_label"]
            )
        else:
            label_may_match = (zone_map["least_label"] != self.labels) | (
                zone_map["greatest_label"] != self.labels
            )
        overlaps = (lower_bounds <= self.highest) & (
            upper_bounds >= np.maximum(self.lowest, min_scores)
        )
        return np.flatnonzero(label_may_match[self.query] & overlaps)

    def admitted(
        self, windows: np.ndarray, block: dict, min_scores: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the window, id and score of each match between ``windows`` and block rows scoring at least ``min_scores``.

        Each query is scored once. Only the few rows within the overall range of its windows are checked against each window.
        """
        queries, window_to_query = np.unique(self.query[windows], return_inverse=True)
        window_min = np.maximum(self.lowest[windows], min_scores[windows])
        window_max = self.highest[windows]
        query_min = np.full(len(queries), ~UNRANKED)
        query_max = np.full(len(queries), UNRANKED)
        np.minimum.at(query_min, window_to_query, window_min)
        np.maximum.at(query_max, window_to_query, window_max)
        products = inner_products(
            self.vectors[queries], block["components"].reshape(len(block["ids"]), -1)
        )
        candidates = np.flatnonzero(
            (products >= query_min[:, None]) & (products <= query_max[:, None])
        )
        query_idx, row_idx = np.divmod(candidates, len(block["ids"]))

        labels_match = self.labels[queries[query_idx]] == block["labels"][row_idx]
        eligible = (
            labels_match & (self.ids[queries[query_idx]] != block["ids"][row_idx])
            if self.same_label
            else ~labels_match
        )
        query_idx, ids, scores = (
            query_idx[eligible],
            block["ids"][row_idx[eligible]],
            products.ravel()[candidates[eligible]],
        )
        starts, ends = (
            np.searchsorted(query_idx, window_to_query, side)
            for side in ("left", "right")
        )
        window_idx = np.repeat(np.arange(len(windows)), ends - starts)
        entry_idx = run_indices(starts, ends - starts)
        in_range = (scores[entry_idx] >= window_min[window_idx]) & (
            scores[entry_idx] <= window_max[window_idx]
        )
        return (
            windows[window_idx[in_range]],
            ids[entry_idx[in_range]],
            scores[entry_idx[in_range]],
        )

    def leaders(self, blocks: Iterator[dict], k: int) -> TopKAccumulator:
        """Accumulate the top ``k`` rows per window. A full window skips blocks that cannot match its k-th best score."""
        top_k = TopKAccumulator(len(self.query), k)
        for block in blocks:
            min_scores, batch_size = top_k.to_reach, 1 + _MAX_SCORES_PER_BATCH // len(
                block["ids"]
            )
            candidates = self.reaching(block, min_scores)
            for windows in (
                candidates[start : start + batch_size]
                for start in range(0, len(candidates), batch_size)
            ):
                top_k.offer_entries(*self.admitted(windows, block, min_scores))
        return top_k


def _compute_curve_keys(
    vectors: pa.Array, means: np.ndarray, stddevs: np.ndarray
) -> pa.Array:
    scaled = 0.5 + (as_matrix(vectors, len(means)) - means) / (
        2 * _GRID_REACH * np.maximum(stddevs, 1e-9)
    )
    keys = hilbert_keys((scaled * 2**_GRID_BITS).clip(0, 2**_GRID_BITS - 1), _GRID_BITS)
    buffers = [None, pa.py_buffer(np.ascontiguousarray(keys))]
    return pa.Array.from_buffers(pa.binary(keys.shape[1]), len(keys), buffers).cast(
        pa.binary()
    )


def _curve_id_for_label(rows: DataFrame, min_rows: float) -> Column:
    """Return the label as the curve id if it has at least ``min_rows`` rows. Rarer labels share the null curve id."""
    frequent_labels = rows.groupBy("label").count().where(col("count") >= min_rows)
    return when(
        col("label").isin([row.label for row in frequent_labels.collect()]),
        col("label"),
    )


def _pack_blocks(
    batches: Iterator[pa.RecordBatch], width: int, block_rows: int
) -> Iterator[pa.RecordBatch]:
    chunks = (
        batch.slice(start, block_rows)
        for batch in batches
        for start in range(0, len(batch), block_rows)
    )
    for block_id, rows in zip(count(TaskContext.get().partitionId() << 32), chunks):
        vectors = as_matrix(rows["vector"], width)
        labels = rows["label"].to_numpy()
        zone_map = (
            [block_id],
            [vectors.min(axis=0)],
            [vectors.max(axis=0)],
            [labels.min()],
            [labels.max()],
        )
        payload = {
            "ids": rows["id"],
            "labels": labels,
            "marks": rows["marked"],
            "components": vectors.ravel(),
        }
        list_columns = {
            name: to_list_array(values, [len(values)])
            for name, values in payload.items()
        }
        yield pa.record_batch(dict(zip(_ZONE_MAP_COLUMNS, zone_map)) | list_columns)


@dataclass(frozen=True)
class VectorBlocks:
    """Stored vectors of ``width`` dimensions. ``blocks`` has one row per block, each in its own Parquet row group."""

    blocks: DataFrame
    width: int

    @classmethod
    def write(cls, rows: DataFrame, path: str, block_rows: int = 1000) -> Self:
        """Write rows with ``id``, ``label``, integer ``vector`` and boolean ``marked`` columns, all non-null.

        Duplicate vectors are ordered by id, which spreads them across blocks and tasks to avoid skew.
        """
        spark = rows.sparkSession
        value = col("value").cast("double")
        components = rows.select(posexplode("vector").alias("axis", "value"))
        axis_stats = components.groupBy("axis").agg(
            avg(value), stddev_pop(value), F.max(F.abs(value))
        )
        _, means, stddevs, max_abs = np.array(
            sorted(axis_stats.collect()) or [(0, 0, 0, 0)], float
        ).T
        if max_abs @ max_abs >= _LARGEST_SCORE:
            raise ValueError(
                "the components are too large for inner products in 64-bit integers"
            )
        num_rows, width = rows.count(), len(means)
        parallelism = min(spark.sparkContext.defaultParallelism, num_rows // block_rows)
        num_files = max(1, parallelism, math.ceil(num_rows * width / _CELLS_PER_FILE))

        curve_key = apply_arrow_udf(
            lambda vectors: _compute_curve_keys(vectors, means, stddevs),
            "binary",
            col("vector"),
        )
        curve_id = _curve_id_for_label(rows, max(block_rows, num_rows / _MAX_CURVES))
        sort_keys = ("curve", "place", "id")
        keyed_rows = rows.withColumns(
            {"curve": curve_id, "place": curve_key, "origin": spark_partition_id()}
        )
        sorted_rows = keyed_rows.repartitionByRange(
            num_files, *sort_keys, "origin"
        ).sortWithinPartitions(*sort_keys)
        blocks = map_batches(
            sorted_rows,
            lambda batches: _pack_blocks(batches, width, block_rows),
            _BLOCK_SCHEMA,
        )
        blocks.write.option("parquet.block.row.count.limit", 1).parquet(path)
        return cls(spark.read.schema(_BLOCK_SCHEMA).parquet(path), width)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Self:
        """Load the blocks that ``write`` stored at ``path``, in this or an earlier session."""
        blocks = spark.read.schema(_BLOCK_SCHEMA).parquet(path)
        (width,) = blocks.select(array_size("low")).first() or (1,)
        return cls(blocks, width)

    def _to_read(self, broadcast_queries: Broadcast) -> DataFrame:
        """Prune blocks that no window can match, scanning only the zone maps."""

        def prune_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                is_candidate = [
                    len(broadcast_queries.value.reaching(zone_map)) > 0
                    for zone_map in iter_block_records([batch])
                ]
                yield batch.select(["file", "block"]).filter(is_candidate)

        file_name = col("_metadata.file_name")
        zone_maps = self.blocks.select(file_name.alias("file"), *_ZONE_MAP_COLUMNS)
        candidates = materialize(
            map_batches(zone_maps, prune_blocks, "file string, block bigint")
        )
        pruned_by_file = self.blocks.where(
            file_name.isin(
                [name for (name,) in candidates.select("file").distinct().collect()]
            )
        )
        if candidate_rows := collect_if_small(
            candidates.select("block"), _MOST_LISTED_BLOCKS
        ):
            return pruned_by_file.where(
                f"block IN ({', '.join(f'{row.block}L' for row in candidate_rows)})"
            )
        return pruned_by_file

    def blocks_to_read(self, queries: RangeQueries) -> DataFrame:
        """Return the rows of ``blocks`` that a search for these queries would read."""
        return self._to_read(self.blocks.sparkSession.sparkContext.broadcast(queries))

    def search(self, queries: RangeQueries, k: int) -> DataFrame:
        """Return the ``id``, ``score`` and ``rank`` of the top ``k`` rows per ``window`` index, breaking ties by id.

        The queries and their windows are broadcast, so the caller must bound their size.
        """
        broadcast_queries = self.blocks.sparkSession.sparkContext.broadcast(queries)

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            entries = broadcast_queries.value.leaders(
                iter_block_records(batches), k
            ).entries()
            yield pa.record_batch(list(entries), names=["window", "id", "score"])

        partial_top_k = map_batches(
            self._to_read(broadcast_queries),
            search_partition,
            "window bigint, id bigint, score bigint",
        )
        return merge_top_k(partial_top_k, ["window"], "id", k)
