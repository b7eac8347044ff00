"""Concurrent execution of independent Spark actions, so that straggler tasks do not leave the cluster idle."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from skyledger.scratch import get_shared_dir


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run all ``actions`` to completion and return their results in order, or raise the first error in that order."""
    # The first call may initialize the shared directory, which is not thread-safe, so make it before starting threads.
    get_shared_dir(spark)
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
