"""Run independent Spark jobs concurrently."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession,
    job: Callable[[Item], Result],
    items: Iterable[Item],
    parallelism: int = 8,
) -> list[Result]:
    """Call `job` for each item in a thread pool, so that cores left idle by one job can be used by the others.

    Results are returned in input order. Each job inherits the caller's job group and tags.
    """
    with ThreadPoolExecutor(parallelism) as pool:
        # Wrap once per item, because threads that share a wrapper also share its job properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]
