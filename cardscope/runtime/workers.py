"""Helpers for running the library's NumPy code in Spark tasks, even on executors without the library installed."""

import functools
import gc
import io
import threading
import zipfile
from collections.abc import Callable
from pathlib import Path

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import DataType

from cardscope.runtime import files
from cardscope.runtime.scratch import new_scratch_path

_PACKAGE_DIR = Path(__file__).parents[1]

_distribution_lock = threading.Lock()


@functools.cache
def _add_package_to_context(context: SparkContext) -> None:
    spark = SparkSession.active()
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.writestr(
                source.relative_to(_PACKAGE_DIR.parent).as_posix(), source.read_bytes()
            )
    path = new_scratch_path(spark, "library") + ".zip"
    files.write_bytes(spark, path, buffer.getvalue())
    context.addPyFile(path)


def _distribute_package() -> None:
    """Ship the package to the executors via shared storage, unless it was already submitted as an archive."""
    if _PACKAGE_DIR.is_dir():
        with _distribution_lock:
            _add_package_to_context(SparkSession.active().sparkContext)


@functools.cache
def shorten_collections() -> None:
    """Exclude this worker's loaded modules from future garbage collection. Call from within a task.

    A worker runs GC after every task, however short, and would otherwise scan NumPy, pandas and Arrow each time.
    """
    gc.collect()
    gc.freeze()


def apply_arrow_udf(
    func: Callable, return_type: str | DataType, *columns: Column
) -> Column:
    """Apply ``func`` as an Arrow UDF that takes one Arrow array per input column and returns an Arrow array."""
    _distribute_package()
    return arrow_udf(func, return_type)(*columns)


def map_batches(df: DataFrame, func: Callable, schema: str) -> DataFrame:
    """Transform each partition's Arrow record batches with ``func``."""
    _distribute_package()
    return df.mapInArrow(func, schema)


def map_groups(grouped: GroupedData, func: Callable, schema: str) -> DataFrame:
    """Transform each group's Arrow table with ``func``. Each group must fit in a single task's memory."""
    _distribute_package()
    return grouped.applyInArrow(func, schema)
