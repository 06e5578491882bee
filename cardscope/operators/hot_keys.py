"""Detection of hot keys (keys with too many rows for one task) and skew-aware joins.

The choice of hot keys only affects how work is partitioned. Results are exact regardless.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    broadcast,
    col,
    desc,
    explode,
    expr,
    get,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
    zeroifnull,
)

from cardscope.functions.arithmetic import constant_array
from cardscope.functions.text import quoted
from cardscope.operators.partitioning import prepare_join_side, tasks_for
from cardscope.runtime.settings import MIN_PIECE_ROWS, SHUFFLE_PARTITIONS

SAMPLES_PER_BUCKET = 64
_BUCKETS_PER_PARTITION = 2
_SALT_COLUMN = "_salt"
# Maximum number of dimension rows to broadcast for the most frequent keys, regardless of the dimension's size.
_COMMON_KEYS = 150_000


@dataclass(frozen=True)
class HotKeys:
    """Values of ``keys`` with more than ``piece_rows`` rows (half a shuffle partition) out of about ``total_rows``.

    ``pieces`` maps each hot key's hash to the number of buckets of that size it needs, most frequent first.
    There are at most two hot keys per shuffle partition regardless of table size, so any table
    with one row per hot key or bucket is small enough to broadcast. For a single string key,
    ``texts`` holds the hot values themselves.
    """

    keys: tuple[str, ...]
    total_rows: int
    piece_rows: int
    pieces: Mapping[int, int]
    texts: Sequence[str | None] = ()

    @classmethod
    def find(cls, rows: DataFrame, keys: Sequence[str]) -> Self:
        """Detect hot keys from a small sample. This scans the key columns, so they should be cheap to compute."""
        fraction = min(1.0, SAMPLES_PER_BUCKET / MIN_PIECE_ROWS.of(rows.sparkSession))
        return cls.from_counts(
            rows.select(*keys).sample(fraction, seed=0), keys, lit(1 / fraction)
        )

    @classmethod
    def from_counts(
        cls, counts_df: DataFrame, keys: Sequence[str], count: Column
    ) -> Self:
        """Detect hot keys from a DataFrame in which each row represents ``count`` rows of its key."""
        spark = counts_df.sparkSession
        max_buckets = SHUFFLE_PARTITIONS.of(spark) * _BUCKETS_PER_PARTITION
        is_string_key = [
            data_type for _, data_type in counts_df.select(*keys).dtypes
        ] == ["string"]
        key_value = col(keys[0]) if is_string_key else lit(0)
        top_keys = (
            counts_df.select(
                xxhash64(*keys).alias("key"),
                key_value.alias("text"),
                count.alias("count"),
            )
            .groupingSets([["key", "text"], []], "key", "text")
            .agg(F.sum("count").alias("count"))
            .orderBy(desc("count"), "key")
            .limit(max_buckets + 1)
            .collect()
        )
        sizes = {key: size for key, _, size in reversed(top_keys)}
        total_rows = round(sizes.pop(None, None) or 0)
        bucket_size = max(MIN_PIECE_ROWS.of(spark), math.ceil(total_rows / max_buckets))
        bucket_counts = {
            key: math.ceil(size / bucket_size)
            for key, size in reversed(sizes.items())
            if size > bucket_size
        }
        hot_values = [
            key_value
            for key, key_value, _ in top_keys
            if is_string_key and key in bucket_counts
        ]
        return cls(tuple(keys), total_rows, bucket_size, bucket_counts, hot_values)

    def __bool__(self) -> bool:
        return bool(self.pieces)

    def is_hot(self) -> Column:
        """Return a predicate matching rows with a hot key. Null counts as a key, and is often the most frequent."""
        if not self:
            return lit(False)
        if self.texts:
            # Unlike a filter on the hash, this predicate can be pushed down to a Parquet scan.
            key = col(quoted(self.keys[0]))
            is_hot_value = key.isNotNull() & key.isin(
                [value for value in self.texts if value is not None]
            )
            return is_hot_value | key.isNull() if None in self.texts else is_hot_value
        hashes = ", ".join(f"{key}L" for key in self.pieces)
        return expr(f"xxhash64({', '.join(map(quoted, self.keys))}) IN ({hashes})")

    def piece_count(self) -> Column:
        """Return the number of buckets for each row's key, which is 1 unless the key is hot."""
        position = array_position(
            constant_array(list(self.pieces), "bigint"), xxhash64(*self.keys)
        )
        count = get(
            constant_array(list(self.pieces.values()), "int"), position.cast("int") - 1
        )
        return when(self.is_hot(), count).otherwise(1)


def lookup(
    rows: DataFrame,
    dimension: DataFrame,
    hot: HotKeys,
    row_id: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join ``rows`` to a dimension table of any size with one row per value of ``hot.keys``.

    Rows with a hot key are salted by ``row_id``, which must uniquely identify them, and the matching
    ``dimension`` row is replicated for each salt. Spark auto-broadcasts the dimension if it is small enough.
    """
    keys = list(hot.keys)
    if not hot:
        return rows.join(prepare_join_side(dimension, keys, hot.total_rows), keys, how)
    if rows.select(keys).dtypes != dimension.select(keys).dtypes:
        raise ValueError(
            f"{keys} must have the same types on both sides, as hot keys are known by their hash"
        )
    salted_df = rows.withColumn(_SALT_COLUMN, pmod(F.hash(*row_id), hot.piece_count()))
    replicated_df = dimension.withColumn(
        _SALT_COLUMN, explode(sequence(lit(0), hot.piece_count() - 1))
    )
    return salted_df.join(
        prepare_join_side(replicated_df, [*keys, _SALT_COLUMN], hot.total_rows),
        [*keys, _SALT_COLUMN],
        how,
    ).drop(_SALT_COLUMN)


def skew_aware_lookup(
    rows: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    count: str,
    row_id: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Run a left or inner ``lookup`` on a dimension whose ``count`` column holds each key's frequency in ``rows``.

    The most frequent keys use a broadcast join, so only the remaining rows are shuffled. This reads ``rows`` twice
    when it is large, and the dimension several times, so both should be materialized.
    """
    hot = HotKeys.from_counts(dimension, keys, col(count))
    frequency = zeroifnull(count)
    if tasks_for(rows.sparkSession, hot.total_rows) == 1:
        return lookup(rows, dimension, hot, row_id, how)
    top_counts_df = (
        dimension.select(frequency.alias(count))
        .orderBy(desc(count))
        .limit(_COMMON_KEYS + 1)
    )
    num_keys, threshold = top_counts_df.agg(F.count("*"), F.min(count)).first()
    if num_keys <= _COMMON_KEYS:
        return rows.join(broadcast(dimension), list(keys), how)
    frequent_df = dimension.where(frequency > threshold)
    rare_df = dimension.where(frequency <= threshold)
    unmatched_df = rows.join(
        broadcast(frequent_df.select(*keys)), list(keys), "left_anti"
    )
    return rows.join(broadcast(frequent_df), list(keys)).unionByName(
        lookup(unmatched_df, rare_df, hot, row_id, how)
    )
