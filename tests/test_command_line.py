"""End-to-end tests that run the CLI commands in a typical user workflow."""

from datetime import timedelta

import pytest

from cartclock.cli import main
from tests.samples import (
    HEADER,
    MONDAY,
    add_parquet_file,
    export_line,
    make_pick,
    values,
    write_lines,
)


@pytest.fixture
def run(spark, capsys):
    def run_command(*args):
        assert main([str(arg) for arg in args]) == 0
        return capsys.readouterr().out

    return run_command


def test_pipeline_from_export_files_to_predictions(spark, run, tmp_path):
    export_dir = tmp_path / "exports"
    snapshot_dir = tmp_path / "snapshot"
    model_dir = tmp_path / "model"
    picks = [
        make_pick(2 + n % 4, MONDAY + timedelta(n % 9), los_pick_id=n, to_pick=n % 4.0)
        for n in range(90)
    ]
    write_lines(export_dir / "a.csv", [HEADER, *map(export_line, picks), HEADER])
    add_parquet_file(
        tmp_path, "picks", [make_pick(to_pick=3.0, pick_end_date=None), make_pick()]
    )

    assert "exports/a.csv" in run("check", export_dir)
    run("ingest", export_dir, snapshot_dir)
    assert "unreadable_time" in run("rejects", snapshot_dir)
    assert "median" in run(
        "explore", snapshot_dir, '{"kind": "group", "column": "to_pick"}'
    )
    run("export", snapshot_dir, tmp_path / "csv")
    run("reload", tmp_path / "csv", "--output", tmp_path / "reloaded")
    assert spark.read.parquet(str(tmp_path / "reloaded")).count() == 90
    assert "high_correlation" in run("profile", snapshot_dir, tmp_path / "profile")
    assert "median_ape" in run(
        "study", snapshot_dir, tmp_path / "study", "--trees", 2, "--measure", "absolute"
    )
    run(
        "forecast",
        export_dir,
        tmp_path / "forecast",
        "--trees",
        2,
        "--split",
        0.5,
        "--output",
        tmp_path / "sides",
    )
    assert (
        spark.read.parquet(str(tmp_path / "sides")).filter("side = 'train'").count()
        == 20
    )

    for _ in range(2):
        run("train", snapshot_dir, model_dir, "--trees", 2)
    assert run("superseded", model_dir).strip().endswith("version=0000000001-full")
    run("predict", tmp_path / "picks.parquet", model_dir, tmp_path / "estimates")
    assert values(
        spark.read.parquet(str(tmp_path / "estimates")), "predicted_seconds"
    ) == [pytest.approx(5)]


def test_named_query_accepts_parameters(spark, run, small_data, tmp_path):
    run(
        "query",
        "slowest_picks",
        small_data,
        "--set",
        "count=2",
        "--output",
        tmp_path / "result",
    )
    assert set(values(spark.read.parquet(str(tmp_path / "result")), "place")) == {1, 2}


def test_rejects_unknown_query_parameter(capsys):
    with pytest.raises(SystemExit):
        main(["query", "slowest_picks", "anywhere", "--set", "size=2"])
    assert "the parameters of slowest_picks are: count" in capsys.readouterr().err


def test_missing_snapshot_fails_with_error_message(spark, tmp_path, caplog):
    assert main(["year", str(tmp_path / "nowhere")]) == 1
    assert "has not been written" in caplog.text
