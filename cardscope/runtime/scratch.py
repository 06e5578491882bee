"""Store intermediate results in the cluster's shared directory, where they survive executor loss."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from cardscope.runtime import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_shared_folder_lock = threading.Lock()
# Paths written by `materialize` within the innermost `scratch_scope`.
_scoped_tables: ContextVar[list[str]] = ContextVar("scoped_tables")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured by ``spark.checkpoint.dir``.

    It also becomes the SparkContext's checkpoint directory if none is set. Only a local session
    may leave it unset, in which case a temporary directory is used.
    """
    sc = spark.sparkContext
    with _shared_folder_lock:
        configured_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
        if sc.getCheckpointDir() is None:
            if not configured_dir and sc.master.partition("[")[0] != "local":
                raise ValueError(
                    f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
                )
            sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="cardscope-"))
    return configured_dir or sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under this application's subdirectory of the shared directory."""
    app_dir = f"cardscope-{spark.sparkContext.applicationId}"
    return files.join(get_shared_folder(spark), app_dir, f"{prefix}-{uuid.uuid4().hex}")


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet once and read them back, giving Spark size statistics and column pruning."""
    spark = rows.sparkSession
    path = new_scratch_path(spark, "scratch")
    _scoped_tables.get([]).append(path)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete tables materialized in the block on exit, even on failure. They must not be read afterwards."""
    paths: list[str] = []
    token = _scoped_tables.set(paths)
    try:
        yield
    finally:
        _scoped_tables.reset(token)
        for path in paths:
            files.remove(spark, path)


def apply_stages(
    rows: DataFrame, stages: Iterable[Callable[[DataFrame], DataFrame]]
) -> DataFrame:
    """Apply the stages in order, materializing each output as the input to the next.

    Once a stage has written its output or failed, its intermediate tables and the previous stage's output are
    deleted. Only the final output is retained.
    """
    last_output_paths: list[str] = []
    for stage in stages:
        with scratch_scope(rows.sparkSession):
            _scoped_tables.get().extend(last_output_paths)
            rows = materialize(stage(rows))
            last_output_paths = [_scoped_tables.get().pop()]
    _scoped_tables.get([]).extend(last_output_paths)
    return rows


@contextmanager
def persisted(rows: DataFrame) -> Iterator[None]:
    """Cache ``rows`` for the duration of the block. Spark recomputes any partitions lost with an executor."""
    rows.persist()
    try:
        yield
    finally:
        rows.unpersist()


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows``, preserving partitioning and row order within partitions."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()
