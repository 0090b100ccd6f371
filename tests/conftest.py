"""Shared pytest fixtures."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from cartclock.session import BROADCAST_BYTES_SETTING, TASK_ROWS_SETTING
from tests import samples


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.driver.memory": "6g",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "2000",
        # Use a zone with DST transitions, so that unintended time zone conversions cause test failures.
        "spark.sql.session.timeZone": "Europe/Berlin",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    session = SparkSession.builder.master("local[*]").config(map=settings).getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def as_if_huge(spark: SparkSession) -> Iterator[None]:
    """Lower the size thresholds so that small tables use the query plans intended for large ones."""
    thresholds = {
        TASK_ROWS_SETTING: "40",
        BROADCAST_BYTES_SETTING: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with samples.settings(spark, thresholds):
        yield


@pytest.fixture
def counting_passes(
    spark: SparkSession,
) -> Callable[[DataFrame], tuple[DataFrame, Callable[[], float]]]:
    """Provide a helper that returns an instrumented DataFrame and a function reporting its scan count so far."""

    def track_scans(df: DataFrame) -> tuple[DataFrame, Callable[[], float]]:
        rows_read = spark.sparkContext.accumulator(0)
        row_count = df.count()

        def count_rows(batches: Iterator) -> Iterator:
            for batch in batches:
                rows_read.add(batch.num_rows)
                yield batch

        return df.mapInArrow(count_rows, df.schema), lambda: rows_read.value / row_count

    return track_scans


@pytest.fixture(scope="session")
def small_data() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def medium_data() -> str:
    """Dataset with enough picks to evaluate model quality."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    return samples.write_tables(
        tmp_path_factory.mktemp("awkward"),
        files=3,
        **samples.generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def learnable_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Edge-case picks, excluding valid picks with random outlier durations of minutes to hours."""
    picks = [
        row
        for row in samples.generate_edge_case_tables()["picks"]
        if not samples.is_duration_outlier(row)
    ]
    return samples.write_tables(
        tmp_path_factory.mktemp("learnable"), files=3, picks=picks
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    return samples.write_tables(tmp_path_factory.mktemp("empty"))
