"""Run independent sequences of Spark jobs concurrently to keep executors busy during query planning."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_CALLS = 5


def run_concurrently(
    spark: SparkSession,
    funcs: Iterable[Callable[[], object]],
    max_workers: int = MAX_CONCURRENT_CALLS,
) -> list:
    """Run callables in a thread pool and return results in input order. Jobs inherit the caller's job group."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func)) for func in funcs
        ]
        return [future.result() for future in futures]
