"""Tests for running Spark actions concurrently."""

import threading
import time
from functools import partial

import pytest
from pyspark.sql import functions as F

from cartclock.jobs.comparison import compare_families
from cartclock.plans.inputs import read_valid_picks
from cartclock.session import run_concurrently


def test_nested_calls_preserve_order_and_share_bounded_thread_pool(spark):
    threads = set()

    def build_range(start, count):
        threads.add(threading.current_thread())
        if count == 1:
            return [start]
        chunks = run_concurrently(
            spark,
            (
                partial(build_range, start + i * count // 5, count // 5)
                for i in range(5)
            ),
        )
        return [number for chunk in chunks for number in chunk]

    assert build_range(0, 125) == list(range(125))
    assert 1 < len(threads) <= 17 and not spark.sparkContext.getJobTags()


def test_failed_fit_cancels_concurrent_fits(spark, small_data):
    fit_started = threading.Event()

    def run_slow_fit(train_df):
        fit_started.set()
        spark.range(10**12, numPartitions=2).agg(F.max(F.xxhash64("id"))).collect()

    def run_failing_fit(train_df):
        fit_started.wait()
        raise ArithmeticError("diverged")

    start_time = time.monotonic()
    with pytest.raises(ArithmeticError, match="diverged"):
        compare_families(
            read_valid_picks(spark, small_data),
            {"failing": run_failing_fit},
            {"endless": run_slow_fit},
        )
    assert time.monotonic() - start_time < 120
    assert spark.range(3).count() == 3
