"""Check that table writes are atomic and idempotent across failures and retries."""

from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartclock import workspace
from cartclock.sources import versions
from cartclock.sources.stored import (
    AppendTable,
    DeliveryConflictError,
    KeyedTable,
    id_range_bucket,
)
from cartclock.sources.tables import create_small_df
from cartclock.sources.versions import NotPublishedError
from tests.samples import settings, values

SCHEMA = StructType().add("key", "integer").add("text", "string")


@pytest.fixture
def rows(spark):
    return lambda *pairs: create_small_df(spark, pairs, SCHEMA)


@pytest.fixture
def stop_midway(spark):
    def run_failing_write(write_fn):
        failing_col = F.when(F.col("id") == 99, F.raise_error("stopped")).otherwise(
            "partial"
        )
        with pytest.raises(SparkRuntimeException, match="stopped"):
            write_fn(
                spark.range(100).select(
                    F.col("id").cast("int").alias("key"), failing_col.alias("text")
                )
            )

    return run_failing_write


def test_reading_missing_or_partially_written_table_raises(
    spark, tmp_path, stop_midway
):
    table = AppendTable(spark, str(tmp_path / "table"), SCHEMA)
    with pytest.raises(NotPublishedError, match="has not been written"):
        table.read()
    stop_midway(table.replace)
    with pytest.raises(NotPublishedError, match="half written"):
        table.read()
    assert table.read_or_empty().isEmpty()


def test_replace_is_atomic_and_preserves_unrelated_files(
    spark, tmp_path, rows, stop_midway
):
    (tmp_path / "notes.txt").write_text("not the library's")
    table = AppendTable(spark, str(tmp_path), SCHEMA)
    table.replace(rows((1, "old")))
    stop_midway(table.replace)
    assert values(table.read()) == [(1, "old")]
    table.replace(rows((2, "new")))
    assert values(table.read()) == [(2, "new")]
    assert [Path(path).name for path in versions.superseded(spark, str(tmp_path))] == [
        "version=0000000001-full",
        "version=0000000002-full",
    ]
    assert (tmp_path / "notes.txt").exists()


def test_append_is_idempotent_per_delivery(spark, tmp_path, rows, stop_midway):
    table = AppendTable(spark, str(tmp_path), SCHEMA, partition_by=["key"])
    stop_midway(lambda failing_df: table.append(failing_df, "monday"))
    assert [
        table.append(rows((1, "a")), label) for label in ("monday", "monday", "tuesday")
    ] == [True, False, True]
    assert values(table.read()) == [(1, "a"), (1, "a")]
    for conflicting_df in (rows((1, "b")), rows((1, "a"), (1, "a")), rows()):
        with pytest.raises(DeliveryConflictError, match="monday"):
            table.append(conflicting_df, "monday")
    with pytest.raises(ValueError, match="label"):
        table.append(rows(), "../elsewhere")


@pytest.mark.parametrize("compact_after", [2, 50])
def test_upsert_replaces_all_rows_with_matching_key(
    spark, tmp_path, rows, stop_midway, compact_after
):
    bucket_col = F.col("key") % 3
    table = KeyedTable(
        spark,
        str(tmp_path),
        SCHEMA,
        key=["key"],
        key_range=bucket_col,
        compact_after=compact_after,
    )
    table.replace(rows((1, "a"), (1, "b"), (2, "a"), (3, "a"), (4, "a")))
    table.upsert(rows((1, "c"), (2, "c"), (5, "c")))
    stop_midway(table.upsert)
    for _ in range(2):
        table.upsert(rows((2, "d"), (2, "d")), clearing=rows((2, None), (3, None)))
    assert sorted(values(table.read())) == [
        (1, "c"),
        (2, "d"),
        (2, "d"),
        (4, "a"),
        (5, "c"),
    ]
    assert [
        version.label for version in versions.get_live_versions(spark, str(tmp_path))
    ].count("changes") < compact_after


def test_upsert_read_and_compaction_process_only_affected_partitions(
    spark, tmp_path, rows, as_if_huge
):
    def get_partition_names(paths):
        return {Path(path).parent.name for path in paths}

    def find_shuffled_files(plan, below_exchange=False):
        if plan.nodeName().startswith("Scan parquet"):
            return list(plan.relation().location().inputFiles()) * below_exchange
        children = (plan.children().apply(i) for i in range(plan.children().size()))
        below_exchange |= plan.nodeName() == "Exchange"
        return [
            path
            for child in children
            for path in find_shuffled_files(child, below_exchange)
        ]

    table = KeyedTable(
        spark,
        str(tmp_path),
        SCHEMA,
        key=["key"],
        key_range=id_range_bucket("key"),
        compact_after=2,
    )
    keys = [(bucket << 22) + offset for bucket in range(4) for offset in range(2)]
    table.replace(rows(*((key, "old") for key in keys)))
    assert get_partition_names(table.read_keys(rows((keys[4], None))).inputFiles()) == {
        "key_range=2"
    }

    table.upsert(rows((keys[4], "new")))
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert get_partition_names(
            find_shuffled_files(table.read()._jdf.queryExecution().executedPlan())
        ) == {"key_range=2"}

    table.upsert(rows((keys[4], "newer")))
    assert get_partition_names(
        tmp_path.glob("*-changes/*/*.parquet")
    ) == get_partition_names(tmp_path.glob("*-folded/*/*.parquet"))
    assert get_partition_names(tmp_path.glob("*-folded/*/*.parquet")) == {"key_range=2"}
    assert sorted(values(table.read())) == [
        (key, "newer" if key == keys[4] else "old") for key in keys
    ]


def test_staged_tables_use_configured_checkpoint_directory(spark, tmp_path, rows):
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(spark, {workspace.CHECKPOINT_SETTING: str(tmp_path)}):
            staged_df = workspace.stage(rows((1, "a")))
    assert values(staged_df) == [(1, "a")]
    assert all(str(tmp_path) in path for path in staged_df.inputFiles())
