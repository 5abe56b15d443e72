"""Run independent Spark jobs concurrently so that small tables do not leave the cluster idle."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 12


def run_concurrently(
    spark: SparkSession, jobs: Mapping[str, Callable[[], Result]]
) -> dict[str, Result]:
    """Run jobs in a thread pool and return their results keyed by job name.

    Does not fail fast: all jobs finish first, then any failures are raised as an exception group.
    The threads inherit the caller's job group, so cancelling the group cancels their Spark jobs.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = {
            name: pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for name, job in jobs.items()
        }
    errors = {
        name: future.exception()
        for name, future in futures.items()
        if future.exception()
    }
    if errors:
        raise BaseExceptionGroup(
            f"failed for {', '.join(errors)}", list(errors.values())
        )
    return {name: future.result() for name, future in futures.items()}


def map_concurrently(
    spark: SparkSession, names: Iterable[str], job: Callable[[str], Result]
) -> dict[str, Result]:
    """Call `job` on each name using `run_concurrently`."""
    return run_concurrently(spark, {name: partial(job, name) for name in names})
