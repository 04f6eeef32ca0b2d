"""Run the independent steps of a job concurrently."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession, func: Callable[..., Result], arg_tuples: Iterable[tuple]
) -> list[Result]:
    """Call `func` concurrently for each argument tuple, so that straggler tasks don't leave executors idle.

    Each call inherits the caller's job group and scheduler pool. All calls finish before any error is raised.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), *args)
            for args in arg_tuples
        ]
    return [future.result() for future in futures]
