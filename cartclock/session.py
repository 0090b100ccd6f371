"""Spark session setup and the two size thresholds that control how operators handle large data."""

import time
import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

TASK_ROWS_SETTING = "spark.cartclock.taskRows"
BROADCAST_BYTES_SETTING = "spark.cartclock.broadcastBytes"

_THREAD_POOL = ThreadPoolExecutor(16, thread_name_prefix="cartclock")
_CANCEL_INTERVAL_SECONDS = 0.1

Result = TypeVar("Result")


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Return a session for the CLI. The library itself works with any session."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
    return (
        SparkSession.builder.appName("cartclock")
        .config(map={**defaults, **(settings or {})})
        .getOrCreate()
    )


def get_max_task_rows(spark: SparkSession) -> int:
    """Return the row count above which a group is split across multiple tasks."""
    return int(spark.conf.get(TASK_ROWS_SETTING, "500000"))


def get_rows_per_slice(spark: SparkSession) -> int:
    """Return the row count per slice of a large group. Hash partitioning may assign several slices to one task."""
    return max(1, get_max_task_rows(spark) // 4)


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, at which a lookup table is broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES_SETTING, str(64 * 1024**2)))


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently and return their results in input order.

    If one fails, the Spark jobs of the others are cancelled, and its error is raised once they have all
    stopped. Nested calls are safe: they share one thread pool, and each calling thread also runs its own
    actions, so it never blocks waiting for a free worker.
    """
    sc = spark.sparkContext
    job_tag = f"cartclock-{uuid.uuid4().hex}"
    indexed_actions = list(enumerate(actions))
    pending = iter(indexed_actions)
    running = set()
    results = {}
    errors = []

    def run_pending() -> None:
        sc.addJobTag(job_tag)
        for index, action in pending:
            running.add(index)
            try:
                if not errors:
                    results[index] = action()
            except BaseException as error:
                errors.append(error)
            running.remove(index)
        sc.removeJobTag(job_tag)
        # Cancel repeatedly, because an action that is between two jobs may still submit another.
        while errors and running:
            sc.cancelJobsWithTag(job_tag)
            time.sleep(_CANCEL_INTERVAL_SECONDS)

    futures = [
        _THREAD_POOL.submit(inheritable_thread_target(spark)(run_pending))
        for _ in indexed_actions[1:]
    ]
    run_pending()
    for future in [future for future in futures if not future.cancel()]:
        future.result()
    if errors:
        raise errors[0]
    return [results[index] for index, _ in indexed_actions]
