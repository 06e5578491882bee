"""Per-key computations that stay parallel under data skew.

The rows are split into two parts, and the same computation runs on both:

* Regular keys are shuffled once, by key. Any later aggregation, window or join that includes the
  key reuses that partitioning. This matters because a log in arrival order contains each key about
  once per input split, so map-side aggregation would only widen its rows. The number of
  tasks scales with the row count.
* Hot keys are not repartitioned by key. Map-side aggregation is effective for them, so only partial
  aggregates are shuffled, and their windows and joins are split across tasks.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame

from cardscope.operators.groups import Groups, SkewedGroups, RegularGroups
from cardscope.operators.hot_keys import HotKeys
from cardscope.operators.partitioning import repartition_by_keys, tasks_for
from cardscope.operators.relational import union_all
from cardscope.runtime.scratch import materialize
from cardscope.runtime.settings import SHUFFLE_PARTITIONS, TASK_ROWS


@dataclass(frozen=True)
class KeyedRows:
    """A DataFrame (``rows``) and its split into ``parts``: the regular keys, then the ``hot`` keys if there are any.

    ``fan_out`` is the approximate number of rows produced per input row, which determines the input size of a task.
    """

    rows: DataFrame
    hot: HotKeys
    parts: Sequence[Groups]
    fan_out: int = 1

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str], fan_out: int = 1) -> Self:
        """Detect hot keys and split ``df`` into regular and skewed parts. This scans the key columns."""
        return cls.divided(df, HotKeys.find(df, keys), fan_out)

    @classmethod
    def divided(cls, df: DataFrame, hot: HotKeys, fan_out: int = 1) -> Self:
        """Split ``df`` using previously detected hot keys, such as those of an upstream table."""
        regular_df = repartition_by_keys(
            df.where(~hot.is_hot()), hot.keys, hot.total_rows * fan_out
        )
        parts: list[Groups] = [RegularGroups(regular_df, hot.keys)]
        if hot:
            bucket_size = min(
                hot.piece_rows, math.ceil(TASK_ROWS.of(df.sparkSession) / fan_out)
            )
            parts.append(
                SkewedGroups(df.where(hot.is_hot()), hot.keys, hot, bucket_size)
            )
        return cls(df, hot, parts, fan_out)

    def with_hot_rows_stored(self) -> Self:
        """Return a copy with the hot-key rows materialized, since each window reads them several times."""
        regular_part, *skewed_parts = self.parts
        return replace(
            self,
            parts=[
                regular_part,
                *(part.with_rows(materialize(part.rows)) for part in skewed_parts),
            ],
        )

    def where(self, condition: Column) -> Self:
        parts = [part.with_rows(part.rows.where(condition)) for part in self.parts]
        return replace(self, rows=self.rows.where(condition), parts=parts)

    def per_part(self, transform: Callable[[Groups], DataFrame]) -> DataFrame:
        """Apply ``transform`` to each part and union the results. It must process each key independently."""
        return union_all(map(transform, self.parts))

    def aggregate(self, transform: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Run a chain of aggregations through ``per_part``. Every grouping must include the keys."""
        return self.per_part(lambda part: transform(part.rows))

    def in_one_pass(self, transform: Callable[[Self], DataFrame]) -> DataFrame:
        """Materialize a computation with several branches, sharing one scan and shuffle between them."""
        with self.cached() as cached_rows:
            return materialize(transform(cached_rows))

    @contextmanager
    def cached(self) -> Iterator[Self]:
        """Cache the rows so that all jobs inside the ``with`` block share one scan and shuffle.

        Caching preserves lineage, so Spark can recompute partitions after an executor is lost.
        """
        spark = self.rows.sparkSession
        # Spark does not coalesce small partitions of a cached shuffle, so request only as many as the data needs.
        target_tasks = max(
            spark.sparkContext.defaultParallelism,
            math.ceil(self.hot.total_rows / self.hot.piece_rows),
        )
        num_tasks = max(
            min(target_tasks, SHUFFLE_PARTITIONS.of(spark)),
            tasks_for(spark, self.hot.total_rows * self.fan_out),
        )
        regular_part, *skewed_parts = self.parts
        repartitioned = regular_part.with_rows(
            regular_part.rows.repartition(num_tasks, *regular_part.keys)
        )
        parts = [
            part.with_rows(part.rows.persist())
            for part in (repartitioned, *skewed_parts)
        ]
        try:
            cached_df = union_all(part.rows for part in parts)
            cached_df.count()
            yield replace(self, rows=cached_df, parts=parts)
        finally:
            for part in parts:
                part.rows.unpersist()
