"""Concurrent submission of independent Spark jobs."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

MAX_THREADS = 8


def run_concurrently(
    spark: SparkSession,
    actions: Iterable[Callable[[], T]],
    max_threads: int = MAX_THREADS,
) -> list[T]:
    """Run actions concurrently and return their results in input order.

    An incremental write is too small to saturate a cluster, so several can overlap at no extra
    cost. Actions inherit the caller's job group and tags. All of them finish before this function
    returns or raises, so a retry never races with an in-flight write.
    """
    actions = list(actions)
    if len(actions) < 2:
        return [action() for action in actions]
    first_action, *remaining = actions
    with ThreadPoolExecutor(max_threads) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action))
            for action in remaining
        ]
        return [first_action(), *(future.result() for future in futures)]
