"""Shuffle partitioning that scales with row count, so that per-task memory stays bounded as tables grow.

Spark never exceeds ``spark.sql.shuffle.partitions``, and coalesces partitions by compressed size, which does not
reflect how many rows a task will produce from them.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cardscope.runtime.settings import SHUFFLE_PARTITIONS, TASK_ROWS


def tasks_for(spark: SparkSession, num_rows: int) -> int:
    """Return the number of tasks needed to group or sort ``num_rows`` rows: 1, or a multiple of the core count."""
    min_tasks = math.ceil(num_rows / TASK_ROWS.of(spark))
    num_cores = spark.sparkContext.defaultParallelism
    return num_cores * math.ceil(min_tasks / num_cores) if min_tasks > 1 else 1


def repartition_by_keys(df: DataFrame, keys: Sequence[str], num_rows: int) -> DataFrame:
    """Repartition by ``keys`` for a workload of about ``num_rows`` rows. Small shuffles are left for Spark to size."""
    num_tasks = tasks_for(df.sparkSession, num_rows)
    return df.repartition(num_tasks, *keys) if num_tasks > 1 else df.repartition(*keys)


def prepare_join_side(
    dimension_df: DataFrame, keys: Sequence[str], num_rows: int
) -> DataFrame:
    """Repartition the smaller side of a join over about ``num_rows`` rows if more shuffle partitions are needed.

    Spark still broadcasts it if it is small. Otherwise it shuffles the other side to the same number of partitions.
    """
    spark = dimension_df.sparkSession
    num_tasks = tasks_for(spark, num_rows)
    return (
        dimension_df.repartition(num_tasks, *keys)
        if num_tasks > SHUFFLE_PARTITIONS.of(spark)
        else dimension_df
    )
