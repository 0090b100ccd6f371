"""Check that streaming results match batch results regardless of input batching, restarts and replays."""

import os
import time
from collections import Counter
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from cartclock.plans import loading_sql, streams, streams_sql
from cartclock.plans.inputs_sql import POSITIVE, VALID_FEED
from cartclock.schema import DURATION
from cartclock.sources.tables import stream_table
from cartclock.streaming import intake, monitors
from tests.comparing import assert_matches_sql, connect_duckdb
from tests.samples import (
    HEADER,
    add_parquet_file,
    generate_edge_case_tables,
    export_line,
    make_pick,
    values,
    write_lines,
)


def _delete_last_checkpoint_commit(job_dir: Path) -> None:
    """Delete each checkpoint's latest commit to simulate a crash between writing a batch and committing it."""
    for commits_dir in job_dir.glob("**/checkpoint/commits"):
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def _run_in_two_batches(spark, tmp_path, query, streamed_table):
    data_dir = tmp_path / "data"
    job_dir = tmp_path / "job"
    tables = generate_edge_case_tables()
    streamed_rows = tables.pop(streamed_table)
    for name, static_rows in tables.items():
        add_parquet_file(data_dir, name, static_rows)
    add_parquet_file(data_dir, streamed_table, streamed_rows[::2])
    query(spark, str(data_dir), str(job_dir))
    _delete_last_checkpoint_commit(job_dir)
    add_parquet_file(data_dir, streamed_table, streamed_rows[1::2])
    return query(spark, str(data_dir), str(job_dir)), str(data_dir)


@pytest.mark.parametrize(
    "name, streamed",
    [
        ("stream_hourly_duration", "picks"),
        ("stream_article_counts", "picks"),
        ("stream_order_progress", "picks"),
        ("stream_accuracy", "time_estimates"),
        ("stream_slow_pick_alerts", "pick_feed"),
    ],
)
def test_stream_matches_sql_after_batch_replay_and_late_data(
    spark, tmp_path, name, streamed
):
    result_df, data_dir = _run_in_two_batches(
        spark, tmp_path, getattr(streams, name), streamed
    )
    assert_matches_sql(result_df, getattr(streams_sql, name.upper()), data_dir)


def test_unbounded_state_uses_rocksdb_state_store(spark, small_data, tmp_path):
    job = monitors.order_progress(
        stream_table(spark, small_data, "picks"), str(tmp_path)
    )
    job.wait()
    (state_operator,) = job.queries[0].lastProgress.stateOperators
    assert "rocksdbPutCount" in state_operator.customMetrics
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_each_feed_row_is_cleaned_or_quarantined_exactly_once(spark, tmp_path):
    cleaned_df, data_dir = _run_in_two_batches(
        spark, tmp_path, streams.stream_clean_feed, "pick_feed"
    )
    assert_matches_sql(cleaned_df, streams_sql.STREAM_CLEAN_FEED, data_dir)
    quarantined_df = spark.read.parquet(str(tmp_path / "job" / "quarantine" / "table"))
    assert_matches_sql(quarantined_df, loading_sql.REJECTED_PICKS, data_dir)


def test_each_export_is_loaded_once_regardless_of_modification_time(spark, tmp_path):
    export_dir = tmp_path / "in"
    snapshot_dir = tmp_path / "snapshot"

    def run_ingestion():
        picks_df = intake.start_export_ingestion(
            spark, str(export_dir), str(snapshot_dir), files_per_batch=1
        ).wait()
        return sorted(values(picks_df, "file_path", DURATION))

    export_dir.mkdir()
    assert run_ingestion() == []
    for name in ("a.csv", "b.csv.tmp", "old/c.csv"):
        write_lines(
            export_dir / name,
            [HEADER, export_line(make_pick(1)), export_line(make_pick(-1))],
        )
    assert run_ingestion() == [("in/a.csv", 1)]

    _delete_last_checkpoint_commit(snapshot_dir)
    write_lines(
        export_dir / "copy of a.csv", [HEADER + ";", export_line(make_pick(1)) + ";"]
    )
    os.utime(export_dir / "copy of a.csv", (86_400, 86_400))
    assert (
        run_ingestion() == run_ingestion() == [("in/a.csv", 1), ("in/copy of a.csv", 1)]
    )

    for name in ("_b.csv", ".c.csv"):
        write_lines(export_dir / name, [HEADER, export_line(make_pick(2))])
    assert (
        run_ingestion()
        == run_ingestion()
        == [
            ("in/.c.csv", 2),
            ("in/_b.csv", 2),
            ("in/a.csv", 1),
            ("in/copy of a.csv", 1),
        ]
    )


def test_running_stream_updates_table_when_new_data_arrives(spark, tmp_path):
    add_parquet_file(tmp_path, "picks", [make_pick(1)])
    job = monitors.hourly_duration(
        stream_table(spark, str(tmp_path), "picks"), str(tmp_path / "job"), "1 second"
    )
    try:
        job.queries[0].processAllAvailable()
        add_parquet_file(tmp_path / "waiting", "picks", [make_pick(601)])
        (tmp_path / "waiting/picks.parquet/part-0.parquet").rename(
            tmp_path / "picks.parquet/late.parquet"
        )
        deadline = time.monotonic() + 60
        while values(job.read(), "pick_count") != [2] and time.monotonic() < deadline:
            job.queries[0].processAllAvailable()
        assert values(job.read(), "pick_count", "mean_seconds", "outburst_count") == [
            (2, 301, 1)
        ]
    finally:
        job.stop()


def test_restarted_stream_reuses_saved_model(spark, tmp_path):
    predictions_df, data_dir = _run_in_two_batches(
        spark, tmp_path, streams.stream_predict_durations, "pick_feed"
    )
    expected_sql = f"WITH {VALID_FEED} SELECT los_pick_id, {DURATION} AS true_seconds FROM valid_feed"
    assert_matches_sql(predictions_df.drop("predicted_seconds"), expected_sql, data_dir)
    assert len(list((tmp_path / "job" / "model").iterdir())) == 1
    assert max(Counter(values(predictions_df)).values()) == 21


def test_streaming_predictions_outperform_mean_baseline(spark, medium_data):
    result_pdf = (
        streams.stream_predict_durations(spark, medium_data)
        .toPandas()
        .query("true_seconds > 0")
    )
    [(mean_log_seconds,)] = (
        connect_duckdb(medium_data)
        .sql(f"WITH {POSITIVE} SELECT avg(ln({DURATION})) FROM valid")
        .fetchall()
    )
    true_log_seconds = np.log(result_pdf.true_seconds)
    assert (
        (true_log_seconds - np.log(result_pdf.predicted_seconds)) ** 2
    ).mean() <= 0.8 * ((true_log_seconds - mean_log_seconds) ** 2).mean()
