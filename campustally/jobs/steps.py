"""Run independent job steps concurrently."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run ``steps`` in a thread pool and return their results in order.

    Run on its own, a step with a small input would leave most cores idle.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
