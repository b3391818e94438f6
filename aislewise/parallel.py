"""Run independent Spark actions concurrently so that a job's small steps don't leave the cluster idle."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_ACTIONS = 8


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run the actions in a thread pool and return their results in order.

    If an action fails, its exception is raised after the others have finished.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def materialize_frames(spark: SparkSession, obj: object, *property_names: str) -> None:
    """Evaluate the named cached DataFrame properties of `obj` concurrently. They must not depend on each other."""
    run_concurrently(spark, *(partial(getattr, obj, name) for name in property_names))
