"""Session settings for tuning jobs to the cluster size."""

from typing import NamedTuple

from pyspark.sql import SparkSession


class Setting(NamedTuple):
    """A positive integer setting read from the session configuration."""

    name: str
    default: int

    def of(self, spark: SparkSession) -> int:
        value = int(spark.conf.get(self.name, str(self.default)))
        if value < 1:
            raise ValueError(f"{self.name} must be at least 1, not {value}")
        return value


SHUFFLE_PARTITIONS = Setting("spark.sql.shuffle.partitions", 200)

# Number of independent Spark jobs, such as feature families or model fits, submitted concurrently.
CONCURRENT_JOBS = Setting("spark.cardscope.concurrentJobs", 12)

# Keys with at most this many rows are never split across tasks, regardless of skew.
MIN_PIECE_ROWS = Setting("spark.cardscope.minPieceRows", 50_000)

# Approximate maximum number of rows that one task groups or sorts, measured after fan-out.
TASK_ROWS = Setting("spark.cardscope.taskRows", 2_000_000)

# Boosting uses MLlib to fit trees on at most this many rows. Larger tables are packed and cached for all rounds.
MLLIB_BOOSTING_MIN_ROWS = Setting("spark.cardscope.mllibBoostingRows", 5_000)
