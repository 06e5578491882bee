"""Global row numbering, and the exact-size sampling and balanced fold assignment built on it."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    conv,
    lit,
    md5,
    monotonically_increasing_id,
    shiftright,
    substring,
    xxhash64,
)

from cardscope.functions.arithmetic import constant_array
from cardscope.operators.keyed import KeyedRows
from cardscope.runtime.scratch import checkpoint, materialize

# `monotonically_increasing_id` stores the row index in the lower bits and the partition ID in the upper bits.
_INDEX_BITS = 33


def add_row_numbers(
    df: DataFrame, order: Sequence[str | Column], output_col: str
) -> tuple[DataFrame, int]:
    """Sort ``df`` and add consecutive zero-based row numbers. Return the result and its row count.

    Each range partition numbers its own rows, offset by the sizes of the preceding partitions,
    so no task processes more than one partition. The sort order is preserved on write.
    """
    # Checkpoint to freeze the sampled range bounds, which determine the partition sizes.
    sorted_df = checkpoint(
        df.orderBy(*order).withColumn(output_col, monotonically_increasing_id())
    )
    partition_id = shiftright(output_col, _INDEX_BITS).cast("int")
    partition_sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = [
        0,
        *accumulate(
            partition_sizes.get(i, 0)
            for i in range(max(partition_sizes, default=0) + 1)
        ),
    ]
    local_index = col(output_col).bitwiseAND((1 << _INDEX_BITS) - 1)
    return (
        sorted_df.withColumn(
            output_col, constant_array(offsets, "bigint")[partition_id] + local_index
        ),
        offsets[-1],
    )


def with_offsets(counts_df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add ``offset``, the sum of ``count`` over all preceding groups, to a DataFrame with one row per group.

    The offsets allow a large table to be numbered group by group, without a global sort.
    """
    single_group = KeyedRows.of(
        materialize(counts_df.withColumn("_whole", lit(True))), ["_whole"]
    )
    totals_df = single_group.per_part(
        lambda part: part.with_running_totals(order, offset=col("count")).rows
    )
    return materialize(
        totals_df.withColumn("offset", col("offset") - col("count")).drop("_whole")
    )


def _number_keys_randomly(
    df: DataFrame, key: str, seed: int | str, output_col: str
) -> tuple[DataFrame, int]:
    """Number the keys in a pseudorandom order determined only by the keys and the seed."""
    return add_row_numbers(
        df.select(key), [xxhash64(lit(str(seed)), key), key], output_col
    )


def sample_exact_fraction(
    df: DataFrame, key: str, fraction: float, seed: int
) -> DataFrame:
    """Sample exactly ``round(fraction * n)`` of the n rows without replacement. ``key`` must be unique."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"fraction must lie between 0 and 1, not {fraction}")
    keys_df, total_rows = _number_keys_randomly(df, key, f"sample:{seed}", "draw")
    # The inner round removes floating-point error, so that exact halves round to even.
    sampled_keys_df = keys_df.where(
        col("draw") < round(round(total_rows * fraction, 6))
    )
    return df.join(sampled_keys_df.select(key), key, "left_semi")


def assign_balanced_folds(
    df: DataFrame, key: str, num_folds: int, seed: int, repeat: int = 0
) -> DataFrame:
    """Assign a random ``fold`` to each unique ``key``. Fold sizes differ by at most one."""
    keys_df, _ = _number_keys_randomly(df, key, f"folds:{seed}:{repeat}", "fold")
    return keys_df.withColumn("fold", (col("fold") % num_folds).cast("int"))


def hashed_fold(key: str, num_folds: int, seed: int, repeat: int) -> Column:
    """Derive a fold from a hash of the key, which needs no sort and is stable when other rows change."""
    digest = md5(concat(lit(f"{seed}:{repeat}:"), col(key)))
    return (conv(substring(digest, 1, 8), 16, 10).cast("bigint") % num_folds).cast(
        "int"
    )
