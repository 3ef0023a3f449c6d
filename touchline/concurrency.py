"""Concurrent execution of independent Spark actions."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run the actions concurrently and return their results in input order.

    Each action inherits the caller's scratch scope and job group, so cancelling the group cancels them too.
    """
    with ThreadPoolExecutor(max_workers=len(actions) or 1) as pool:
        wrapped_actions = [
            inheritable_thread_target(spark)(action) for action in actions
        ]
        futures = [
            pool.submit(copy_context().run, action) for action in wrapped_actions
        ]
        return [future.result() for future in futures]
