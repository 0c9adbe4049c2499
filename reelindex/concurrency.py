"""Submit independent Spark jobs concurrently so that small jobs don't leave the cluster idle."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_MAX_THREADS = 8


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], Any]]
) -> list[Any]:
    """Run all actions to completion, then return their results or raise the first exception in input order."""
    with ThreadPoolExecutor(_MAX_THREADS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
