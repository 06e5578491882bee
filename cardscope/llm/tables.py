"""Size-aware lookup joins and hash-based sampling."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    octet_length,
    spark_partition_id,
    struct,
    xxhash64,
)
from pyspark.sql.types import BooleanType, NumericType

from cardscope.functions.text import quoted
from cardscope.llm.columns import unique_column_name
from cardscope.operators.hot_keys import HotKeys, lookup
from cardscope.runtime.scratch import materialize
from cardscope.runtime.settings import Setting

# Maximum size of a single broadcast from a corpus operator.
MAX_BROADCAST_BYTES = Setting("spark.cardscope.maxBroadcastBytes", 32 << 20)
# Maximum number of broadcasts a Python worker may hold at once to avoid rescanning the corpus.
BROADCASTS_PER_SCAN = Setting("spark.cardscope.broadcastsPerScan", 8)

_ROW_OVERHEAD_BYTES = 32
_FIELD_BYTES = 8


class LookupTable:
    """A materialized lookup table with at most one row per ``key``, for joining to larger tables.

    Uses a broadcast join if the estimated size is within the limit, and otherwise a shuffle join that salts hot keys.
    """

    def __init__(self, rows: DataFrame, key: str):
        self.rows = materialize(rows)
        self.key = key
        self.is_small = self._bytes() <= MAX_BROADCAST_BYTES.of(rows.sparkSession)

    def _bytes(self) -> int:
        row_bytes = lit(_ROW_OVERHEAD_BYTES + _FIELD_BYTES * len(self.rows.columns))
        for field in self.rows.schema:
            if not isinstance(field.dataType, NumericType | BooleanType):
                row_bytes += coalesce(
                    octet_length(col(field.name).cast("string")), lit(0)
                )
        return self.rows.agg(F.sum(row_bytes)).first()[0] or 0

    def attach(
        self, rows: DataFrame, key: Column, output_col: str, salt_cols: Sequence[str]
    ) -> DataFrame:
        """Left join the matching row as the struct ``output_col`` (null if unmatched), salting hot keys by ``salt_cols``."""
        join_key_col = unique_column_name(rows, "lookup_key")
        keyed_df = rows.withColumn(join_key_col, key)
        lookup_df = self.rows.select(
            col(self.key).alias(join_key_col), struct("*").alias(output_col)
        )
        if self.is_small:
            joined_df = keyed_df.join(broadcast(lookup_df), join_key_col, "left")
        else:
            # Salt by partition id to spread identical rows. Unlike a random salt, it is stable across task retries.
            partition_id_col = unique_column_name(keyed_df, "origin")
            salted_df = keyed_df.withColumn(partition_id_col, spark_partition_id())
            joined_df = lookup(
                salted_df,
                lookup_df,
                HotKeys.find(keyed_df, [join_key_col]),
                [*salt_cols, partition_id_col],
            )
        return joined_df.select(*map(quoted, rows.columns), output_col)

    def remove_from(
        self, rows: DataFrame, key: Column, salt_cols: Sequence[str]
    ) -> DataFrame:
        """Return the rows whose key is not in this table (a left anti join)."""
        match_col = unique_column_name(rows, "found")
        return (
            self.attach(rows, key, match_col, salt_cols)
            .where(col(match_col).isNull())
            .drop(match_col)
        )


def sample_by_key_hash(rows: DataFrame, key: str, limit: int) -> DataFrame:
    """Sample one row per ``key`` for up to ``limit`` keys, choosing the smallest hashes regardless of partitioning.

    Only distinct hashes are ranked, so the sampled rows stay distributed and duplicate keys do not bias the sample.
    """
    key_hash = xxhash64(lit("sample"), key)
    smallest_hashes_df = (
        rows.select(key_hash.alias("draw")).distinct().orderBy("draw").limit(limit)
    )
    return rows.where(
        key_hash <= lit(smallest_hashes_df.agg(F.max("draw")).first()[0])
    ).dropDuplicates([key])
