"""Concurrent submission of independent Spark jobs, so small jobs can use executors that large ones leave idle."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Name = TypeVar("Name")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 6


def run_concurrently(
    spark: SparkSession, names: Iterable[Name], action: Callable[[Name], Result]
) -> dict[Name, Result]:
    """Run ``action`` for each name in a thread pool. Exceptions are raised only after all actions finish."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(action), name)
            for name in names
        }
    return {name: future.result() for name, future in futures.items()}
