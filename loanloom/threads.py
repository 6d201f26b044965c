"""Submit independent Spark jobs concurrently so that small jobs can share the cluster."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor, as_completed
from contextvars import copy_context
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_THREADS = 16


def with_job_properties(
    spark: SparkSession, func: Callable[..., Result]
) -> Callable[..., Result]:
    """Wrap ``func`` for one call on another thread with the caller's job group, pool and tags.

    The caller's scratch scope is also propagated.
    """
    decorator = inheritable_thread_target(spark)
    # With pinned thread mode off, there is nothing to inherit and PySpark returns the session.
    return partial(copy_context().run, func if decorator is spark else decorator(func))


def run_in_parallel(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Call ``func`` on each item concurrently and return the results in input order.

    If any call fails, the earliest exception is raised after all calls have finished.
    """
    with ThreadPoolExecutor(MAX_THREADS) as pool:
        futures = [
            pool.submit(with_job_properties(spark, func), item) for item in items
        ]
        for future in as_completed(futures):
            future.result()
        return [future.result() for future in futures]
