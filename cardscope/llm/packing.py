"""Pack documents into training sequences of several context sizes with almost no padding.

Documents are hash-partitioned across tasks, and each task packs one pool of documents at a time. Within a pool:

1. Each document is routed to the shortest tier that fits it. A document longer than the longest tier fills whole
   windows of that tier, and its remainder is routed.
2. Tiers are packed from longest to shortest, using best-fit bin packing for each window.
3. A window's remaining space is filled from the shorter tiers. A piece is split only when no whole piece fits.
4. Windows are assigned to step groups with equal token capacity and nearly equal attention cost.
"""

import bisect
import heapq
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    inline,
    least,
    lit,
    octet_length,
    sequence,
    substring,
)

from cardscope.llm.arrays import lengths_to_offsets
from cardscope.llm.columns import text_or_empty
from cardscope.llm.tokens import (
    TOKEN_ID_DTYPE,
    TokenBlock,
    pack_token_ids,
    encode_token_blocks,
)
from cardscope.operators.hot_keys import HotKeys
from cardscope.runtime.workers import map_batches

_PIECE_FIELDS = ("doc_id", "start", "length", "doc_tokens", "offset")
_SEQUENCES_SCHEMA = (
    "sequence_id bigint, step_group bigint, context_size bigint, n_tokens bigint, token_ids binary, "
    f"pieces array<struct<{', '.join(f'{name} bigint' for name in _PIECE_FIELDS)}>>"
)

# Sequence and step group IDs hold a task-local counter in these low bits and the partition ID in the high bits.
_LOCAL_ID_BITS = 32
# Deliberately underestimated, so a task sized for one pool almost never needs a second.
_BYTES_PER_TOKEN = 2
_BUNDLES_PER_POOL = 4


@dataclass(frozen=True)
class PackingConfig:
    """Packing settings: context sizes, tokens per optimiser step, and tokens that a task packs at a time.

    One task is used per pool, up to ``ample_tasks``. Beyond that, each task takes up to ``pools_per_task`` pools
    before more tasks are added.
    """

    tiers: tuple[int, ...] = (512, 1024, 2048, 4096)
    step_tokens: int = 1 << 16
    pool_tokens: int = 1 << 22
    ample_tasks: int = 4096
    pools_per_task: int = 128

    def __post_init__(self):
        sizes = [*self.tiers, self.step_tokens]
        if (
            not self.tiers
            or min(sizes) < 1
            or any(next_size % size for size, next_size in zip(sizes, sizes[1:]))
        ):
            raise ValueError(
                "each tier must divide the next one, and the longest must divide step_tokens"
            )

    def tasks_for(self, num_pools: int) -> int:
        return max(
            min(num_pools, self.ample_tasks), math.ceil(num_pools / self.pools_per_task)
        )


class Piece(NamedTuple):
    """A document slice of ``length`` tokens beginning at ``start``. ``document`` is the document's index in its pool."""

    length: int
    document: int
    start: int


class ContextWindow(NamedTuple):
    size: int
    pieces: list[Piece]

    @property
    def cost(self) -> int:
        """Attention cost: the sum of squared piece lengths, since attention does not cross piece boundaries."""
        return sum(piece.length**2 for piece in self.pieces)


class _TieredPieceQueue:
    """Pieces not yet assigned to a window, grouped by tier and sorted by length."""

    def __init__(self, tier_sizes: Sequence[int]):
        self._sizes = tier_sizes
        self._waiting = {size: [] for size in tier_sizes}

    def route(self, piece: Piece) -> None:
        bisect.insort(
            self._waiting[self._sizes[bisect.bisect_left(self._sizes, piece.length)]],
            piece,
        )

    def longest_in_use(self) -> int | None:
        return next(
            (size for size in reversed(self._sizes) if self._waiting[size]), None
        )

    def take(self, max_length: int) -> Piece:
        """Pop the longest piece within ``max_length``. If none fits, split the shortest and requeue the remainder."""
        for queue in reversed(self._waiting.values()):
            if num_fitting := bisect.bisect_left(queue, (max_length + 1,)):
                return queue.pop(num_fitting - 1)
        length, doc_index, start = next(
            queue for queue in self._waiting.values() if queue
        ).pop(0)
        self.route(Piece(length - max_length, doc_index, start + max_length))
        return Piece(max_length, doc_index, start)


def plan_windows(
    doc_lengths: Sequence[int], tier_sizes: Sequence[int]
) -> list[ContextWindow]:
    """Assign every token in a pool to exactly one window. Only the last window can be partially filled."""
    windows = []
    queue = _TieredPieceQueue(tier_sizes)
    max_size = tier_sizes[-1]
    for doc_index, length in enumerate(doc_lengths):
        remainder = length % max_size
        windows += [
            ContextWindow(max_size, [Piece(max_size, doc_index, start)])
            for start in range(0, length - remainder, max_size)
        ]
        if remainder:
            queue.route(Piece(remainder, doc_index, length - remainder))
    while size := queue.longest_in_use():
        pieces, free_space = [], size
        while free_space and queue.longest_in_use():
            pieces.append(queue.take(free_space))
            free_space -= pieces[-1].length
        windows.append(ContextWindow(size, pieces))
    return windows


def balance_steps(
    windows: Sequence[ContextWindow], step_tokens: int
) -> list[list[ContextWindow]]:
    """Balance windows across groups of ``step_tokens`` tokens, with a smaller final group for any remainder.

    In descending order of size and then cost, each window is assigned to the group with the lowest cost per token
    of capacity. Window sizes divide one another, so every group is filled exactly.
    """
    total_size = sum(window.size for window in windows)
    capacity = [
        min(step_tokens, total_size - start)
        for start in range(0, total_size, step_tokens)
    ]
    groups = [[] for _ in capacity]
    free_space = list(capacity)
    load = [0.0] * len(capacity)
    for size in sorted({window.size for window in windows}, reverse=True):
        load_heap = sorted(
            (load[group], group)
            for group in range(len(groups))
            if free_space[group] >= size
        )
        for window in sorted(
            (w for w in windows if w.size == size), key=lambda w: -w.cost
        ):
            _, group = heapq.heappop(load_heap)
            groups[group].append(window)
            free_space[group] -= size
            load[group] += window.cost / capacity[group]
            if free_space[group] >= size:
                heapq.heappush(load_heap, (load[group], group))
    return groups


def _build_sequence_batch(
    pool: TokenBlock,
    groups: list[list[ContextWindow]],
    first_sequence_id: int,
    first_group_id: int,
) -> pa.RecordBatch:
    windows = [window for group in groups for window in group]
    lengths, doc_indices, starts = np.array(
        [piece for window in windows for piece in window.pieces]
    ).T
    piece_counts = [len(window.pieces) for window in windows]
    piece_offsets = lengths_to_offsets(piece_counts)
    token_offsets = lengths_to_offsets(lengths)
    offsets_in_sequence = token_offsets[:-1] - np.repeat(
        token_offsets[piece_offsets[:-1]], piece_counts
    )
    fields = [
        pool.doc_ids.take(doc_indices),
        starts,
        lengths,
        pool.lengths[doc_indices],
        offsets_in_sequence,
    ]
    offsets_in_pool = lengths_to_offsets(pool.lengths)[doc_indices] + starts
    token_ids = np.concatenate(
        [
            pool.ids[offset : offset + length]
            for offset, length in zip(offsets_in_pool, lengths)
        ]
    )
    n_tokens = np.diff(token_offsets[piece_offsets])
    return pa.record_batch(
        {
            "sequence_id": first_sequence_id + np.arange(len(windows)),
            "step_group": first_group_id
            + np.repeat(np.arange(len(groups)), [len(group) for group in groups]),
            "context_size": [window.size for window in windows],
            "n_tokens": n_tokens,
            "token_ids": pack_token_ids(token_ids, n_tokens),
            "pieces": pa.ListArray.from_arrays(
                piece_offsets, pa.StructArray.from_arrays(fields, _PIECE_FIELDS)
            ),
        }
    )


def _repartition_with_salting(texts: DataFrame, config: PackingConfig) -> DataFrame:
    """Repartition the rows into sorted partitions of roughly equal size.

    Duplicate rows would all hash to one partition, so rows with a hot ID are counted and split into salted bundles.
    """
    row_bytes = octet_length("text") + _BYTES_PER_TOKEN
    pool_bytes = config.pool_tokens * _BYTES_PER_TOKEN
    num_pools = math.ceil((texts.agg(F.sum(row_bytes)).first()[0] or 1) / pool_bytes)
    is_hot = HotKeys.find(texts, ["doc_id"]).is_hot()
    unsalted = texts.where(~is_hot).withColumns({"count": lit(1), "first_copy": lit(0)})

    count = col("count")
    rows_per_bundle = ceil(pool_bytes / _BUNDLES_PER_POOL / row_bytes)
    hot_counts = texts.where(is_hot).groupBy("doc_id", "text").count()
    salted = hot_counts.withColumn(
        "first_copy", explode(sequence(lit(0), count - 1, rows_per_bundle))
    )
    bundles = salted.withColumn(
        "count", least(rows_per_bundle, count - col("first_copy"))
    )

    repartitioned = unsalted.unionByName(bundles).repartition(
        config.tasks_for(num_pools), "doc_id", "text", "first_copy"
    )
    copies = explode(sequence(lit(1), count))
    return (
        repartitioned.sortWithinPartitions("doc_id", "text")
        .withColumn("copy", copies)
        .select("doc_id", "text")
    )


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    end_id: int,
    config: PackingConfig = PackingConfig(),
) -> DataFrame:
    """Encode each full ``text`` with the ``tokenizer`` file, append ``end_id``, and pack all tokens into sequences.

    Returns one row per sequence: ``sequence_id`` and ``step_group`` (unique, not consecutive), ``context_size``,
    ``n_tokens``, the unpadded ``token_ids`` as little-endian unsigned 32-bit integers, and its ``pieces`` in order.
    At most one sequence per pool is shorter than its context size.

    A text longer than the longest tier fills whole sequences, and its remainder is packed. Among pieces of equal
    length, the one with the highest ``doc_id`` is placed first, and the one with the lowest is split first.
    A null or empty text encodes to just ``end_id``. Duplicate rows and rows with a null ``doc_id`` are all packed.
    Other columns are ignored, and empty input returns no sequences. A retried task produces the same sequences.
    The input's physical layout only affects the sample used to detect hot IDs.
    """

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_sequence_id = next_group_id = (
            TaskContext.get().partitionId() << _LOCAL_ID_BITS
        )
        for pool in encode_token_blocks(batches, tokenizer, end_id, config.pool_tokens):
            groups = balance_steps(
                plan_windows(pool.lengths.tolist(), config.tiers), config.step_tokens
            )
            yield _build_sequence_batch(pool, groups, next_sequence_id, next_group_id)
            next_sequence_id += sum(map(len, groups))
            next_group_id += len(groups)

    texts = docs.select(col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    return map_batches(
        _repartition_with_salting(texts, config), pack_partition, _SEQUENCES_SCHEMA
    )


def explode_sequence_pieces(sequences: DataFrame) -> DataFrame:
    """Return one row per piece, with its offsets in the document and the sequence, and its slice of ``token_ids``."""
    pieces = sequences.select(
        inline("pieces"), "sequence_id", "step_group", "context_size", "token_ids"
    )
    byte_offset, byte_length = (
        col(name).cast("int") * TOKEN_ID_DTYPE.itemsize for name in ("offset", "length")
    )
    return pieces.withColumn(
        "token_ids", substring("token_ids", byte_offset + 1, byte_length)
    )
