"""Run independent Spark actions concurrently so that one job's stragglers do not leave the cluster idle."""

import math
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from cardscope.runtime.settings import CONCURRENT_JOBS

Item = TypeVar("Item")
Result = TypeVar("Result")


def map_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    jobs_per_action: int = 1,
) -> list[Result]:
    """Apply ``action`` to each item in a thread pool and return the results in input order.

    The threads inherit the caller's scratch scope, job group and scheduler pool, so cancelling the caller cancels
    them too. The pool size is divided by ``jobs_per_action``, the number of concurrent jobs that each action runs.
    """
    with ThreadPoolExecutor(
        math.ceil(CONCURRENT_JOBS.of(spark) / jobs_per_action)
    ) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent actions concurrently and return their results in input order."""
    return map_concurrently(spark, lambda action: action(), actions)
