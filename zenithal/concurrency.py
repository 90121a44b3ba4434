"""Run independent Spark jobs concurrently."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(spark: SparkSession, *steps: Callable) -> tuple:
    """Run the steps concurrently, wait for all of them and return their results in input order.

    Small jobs can then use spare capacity during a large job instead of underutilizing the cluster
    after it. The steps inherit the caller's job group, so cancelling the group cancels them too.
    """
    with ThreadPoolExecutor(max_workers=max(1, len(steps))) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
    return tuple(future.result() for future in futures)
