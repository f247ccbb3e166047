"""Submit independent Spark jobs concurrently, so that short stages do not leave cores idle."""

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(
    spark: SparkSession, steps: Sequence[Callable[[], Any]], parallelism: int = 9
) -> list[Any]:
    """Run the steps in a thread pool and return their results in input order.

    Each step inherits the caller's job group and cleanup context.
    """
    with ThreadPoolExecutor(parallelism) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
        return [future.result() for future in futures]
