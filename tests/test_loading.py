"""Tests for loading exports, snapshots and deliveries. The malformed lines and timestamps are synthetic."""

import gzip
import logging
from collections import Counter
from datetime import date, datetime, timedelta

import pytest

from cartclock.jobs import deliveries, ingest
from cartclock.jobs.daily import DailyMedians
from cartclock.operators.cleaning import valid_picks
from cartclock.schema import DURATION, LOG_COLUMNS, SNAPSHOT_COLUMNS
from cartclock.sources import csv_snapshot, exports, versions
from cartclock.sources.snapshot import Snapshot
from cartclock.sources.stored import DeliveryConflictError, KeyedTable
from cartclock.sources.versions import NotPublishedError
from tests.samples import (
    HEADER,
    MONDAY,
    delivered,
    export_line,
    create_df,
    make_pick,
    settings,
    values,
    write_lines,
)

TUESDAY = MONDAY + timedelta(days=1)


def _create_feed_df(spark, *rows):
    return create_df(spark, [delivered(row) for row in rows], "pick_feed")


def test_ingest_aligns_columns_and_accounts_for_every_line(spark, tmp_path, caplog):
    export_dir = tmp_path / "in 50% ü"
    reordered_columns = ["aisle", *reversed(LOG_COLUMNS)]
    malformed_line = export_line(make_pick(pick_end_date="soon"))
    write_lines(
        export_dir / "a 1+1%.csv",
        ["\ufeff" + HEADER, export_line(make_pick(1)), "", malformed_line, HEADER],
    )
    write_lines(
        export_dir / "b.csv",
        [
            ";".join(reordered_columns),
            export_line(make_pick(2, box_type='x;"y'), reordered_columns),
        ],
        "\r\n",
    )
    write_lines(export_dir / "c.csv", [HEADER])
    for ignored_path in (
        "d.CSV",
        "e.csv.tmp",
        "old/f.csv",
        "year=2020/g.csv",
        "folder.csv/h.csv",
    ):
        write_lines(export_dir / ignored_path, [HEADER, export_line(make_pick(9))])

    with caplog.at_level(logging.INFO, "cartclock"):
        picks_df = ingest.ingest_exports(
            spark, str(export_dir), str(tmp_path / "snapshot")
        )
    assert sorted(values(picks_df, DURATION, "box_type", "los_pick_id")) == [
        (1.0, "RED", 1),
        (2.0, 'x;"y', 1),
    ]
    assert [
        record.getMessage()
        for record in caplog.records
        if record.name.startswith("cartclock")
    ] == [
        f"Read {export_dir.name}/a 1+1%.csv: 3 data lines, 1 picks kept",
        f"Read {export_dir.name}/b.csv: 1 data lines, 1 picks kept",
        f"Read {export_dir.name}/c.csv: 0 data lines, 0 picks kept",
        "The snapshot holds 2 picks from 3 files",
    ]
    rejected_df = Snapshot(spark, str(tmp_path / "snapshot")).set_aside()
    assert Counter(values(rejected_df, "reason")) == {"unreadable_time": 2}
    assert set(values(rejected_df, "line_text")) == {malformed_line, HEADER}
    lines_df = Snapshot(spark, str(tmp_path / "snapshot")).lines()
    assert Counter(values(lines_df, "line_kind")) == {
        "header": 4,
        "empty": 1,
        "data": 3,
    }


def test_file_split_across_partitions_keeps_its_header(spark, tmp_path):
    columns = LOG_COLUMNS[::-1]
    lines = [
        export_line(make_pick(los_pick_id=pick_id), columns) for pick_id in range(300)
    ]
    write_lines(tmp_path / "long.csv", [";".join(columns), *lines, ";".join(columns)])
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        raw_exports = exports.get_export_folder(spark, str(tmp_path)).read()
        assert raw_exports.lines.rdd.getNumPartitions() > 10
        assert Counter(
            values(exports.parse_raw_picks(raw_exports), "los_pick_id")
        ) == Counter([*range(300), None])
        layouts_df = exports.check_layouts(raw_exports.lines)
        assert values(layouts_df, "header_fields", "missing_columns", "standard") == [
            (11, [], False)
        ]


@pytest.mark.parametrize("names", [["a.csv", "_b.csv", ".c.csv"], ["_x=1.csv", ".csv"]])
def test_loads_hidden_export_files(spark, tmp_path, names):
    export_dir = tmp_path / "in [1]"
    for name in [*names, "_d.tmp", "_old.csv/e.csv"]:
        write_lines(export_dir / name, [HEADER, export_line(make_pick())])
    raw_exports = exports.get_export_folder(spark, str(export_dir)).read()
    expected = sorted(f"in [1]/{name}" for name in names)
    assert sorted(values(exports.parse_raw_picks(raw_exports), "file_path")) == expected
    counts_df = exports.summarise_files(exports.parse_and_validate_lines(raw_exports))
    assert sorted(values(counts_df, "file_path", "kept_rows")) == [
        (path, 1) for path in expected
    ]
    assert ingest.ingest_exports(
        spark, str(export_dir), str(tmp_path / "snapshot")
    ).count() == len(names)


def test_loads_hidden_snapshot_files(spark, tmp_path):
    for pick_id, name in enumerate(
        ["a.csv", "_b.csv", ".c.csv", "_old/d", "old/_e=1", "_temporary/0/unfinished"]
    ):
        write_lines(tmp_path / name, ["los_pick_id", str(pick_id)])
    (tmp_path / "f.gz").write_bytes(gzip.compress(b"los_pick_id\n9\n"))
    assert sorted(
        values(ingest.reload_saved_snapshots(spark, str(tmp_path)), "los_pick_id")
    ) == [0, 1, 2, 3, 4, 9]


@pytest.mark.parametrize("mounted", [False, True])
def test_hidden_exports_are_copied_once_on_executors(spark, tmp_path, caplog, mounted):
    sc = spark.sparkContext
    names = ["_a 50% ü.csv", ".b.csv"]
    for i, name in enumerate(names):
        write_lines(tmp_path / "in" / name, [HEADER, export_line(make_pick(i))])
    sc._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.exports.link./all", tmp_path.as_uri()
    )
    export_folder = exports.get_export_folder(
        spark, "viewfs://exports/all/in" if mounted else str(tmp_path / "in")
    )

    def mirroring_triggers_job():
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        previous_job_ids = set(sc.statusTracker().getJobIdsForGroup())
        export_folder.mirror_hidden(str(tmp_path / "mirror"))
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        return not previous_job_ids.issuperset(sc.statusTracker().getJobIdsForGroup())

    assert mirroring_triggers_job() and not mirroring_triggers_job()
    assert "could not copy" not in caplog.text
    mirrored_files = {
        path.name: path.read_bytes() for path in (tmp_path / "mirror").iterdir()
    }
    assert mirrored_files == {
        f"x{name}": (tmp_path / "in" / name).read_bytes() for name in names
    }


def test_loads_hidden_exports_from_hadoop_only_filesystem(
    spark, tmp_path, caplog, monkeypatch
):
    write_lines(tmp_path / "_a.csv", [HEADER, export_line(make_pick())])
    monkeypatch.setattr(
        "cartclock.sources.files.resolve", lambda spark, path: ("other://store/", path)
    )
    assert (
        exports.parse_raw_picks(
            exports.get_export_folder(spark, str(tmp_path)).read()
        ).count()
        == 1
    )
    assert "could not copy" in caplog.text


def test_export_listing_skips_subdirectories_and_raises_on_missing_directory(
    spark, tmp_path
):
    for name in ("a.csv", "old/b.csv"):
        write_lines(tmp_path / name, [HEADER])
    assert (
        len(exports.get_export_folder(spark, str(tmp_path)).read().lines.inputFiles())
        == 1
    )
    with pytest.raises(FileNotFoundError, match="does not exist"):
        ingest.ingest_exports(
            spark, str(tmp_path / "misspelt"), str(tmp_path / "snapshot")
        )


def test_ingest_overwrites_previous_snapshot(spark, tmp_path):
    for seconds in (1, 2):
        write_lines(
            tmp_path / "in" / "a.csv", [HEADER, export_line(make_pick(seconds))]
        )
        assert values(
            ingest.ingest_exports(spark, str(tmp_path / "in"), str(tmp_path / "out")),
            DURATION,
        ) == [seconds]


def test_load_year_needs_no_pick_log_once_snapshot_is_built(spark, tmp_path):
    snapshot_dir = str(tmp_path / "snapshot")
    with pytest.raises(NotPublishedError):
        ingest.load_year(spark, snapshot_dir, 2020)
    with pytest.raises(ValueError, match="needs the pick log"):
        ingest.load_year(spark, snapshot_dir, 2020, rebuild=True)
    log_df = create_df(
        spark,
        [make_pick(1), make_pick(-1), make_pick(2, datetime(2019, 12, 31, 23, 59, 59))],
    )
    assert values(
        ingest.load_year(spark, snapshot_dir, 2020, rebuild=True, pick_log=log_df),
        DURATION,
    ) == [1]
    assert values(ingest.load_year(spark, snapshot_dir, 2019), DURATION) == [2]


def test_csv_snapshot_round_trip_is_lossless(spark, tmp_path):
    box_types = [
        None,
        " a ",
        'say "hi", twice',
        '"',
        "back\\slash\\",
        "#1",
        "GRU\u0308N",
        "two\nlines",
        "c\r\nr\r",
        "na",
    ]
    rows = [
        make_pick(
            0.000001,
            datetime(2020, 3, 29, 2, 30),
            los_pick_id=2**63 - 1,
            box_type=box_type,
        )
        for box_type in box_types
    ]
    picks_df = valid_picks(
        create_df(spark, [*rows, make_pick(weight=1e-7, volume=0.1 + 0.2, art_id=None)])
    )
    csv_snapshot.write_csv_snapshot(
        valid_picks(create_df(spark, [make_pick(9)])), str(tmp_path)
    )
    csv_snapshot.write_csv_snapshot(picks_df, str(tmp_path))

    reloaded_df = csv_snapshot.read_csv_snapshot(spark, str(tmp_path))
    assert Counter(values(reloaded_df, *SNAPSHOT_COLUMNS)) == Counter(
        values(picks_df, *SNAPSHOT_COLUMNS)
    )
    assert all(
        file.read_text().startswith(",los_pick_id,")
        for file in tmp_path.glob("*/*.csv")
    )


def test_permissive_reader_loads_only_current_csv_snapshot(spark, tmp_path):
    for seconds in (9, 67.25):
        csv_snapshot.write_csv_snapshot(
            valid_picks(create_df(spark, [make_pick(seconds, box_type="NA")])),
            str(tmp_path),
        )
    reloaded_df = ingest.reload_saved_snapshots(spark, str(tmp_path))
    assert values(reloaded_df, "box_type", "pick_diff", DURATION) == [
        (None, "0 days 00:01:07.250000000", 67.25)
    ]


def test_superseded_csv_snapshots_are_retained_but_hidden_from_external_readers(
    spark, tmp_path
):
    for seconds in (1, 2, 3):
        csv_snapshot.write_csv_snapshot(
            valid_picks(create_df(spark, [make_pick(seconds)])), str(tmp_path)
        )
    assert values(spark.read.csv(str(tmp_path), header=True), DURATION) == ["3.0"]
    superseded_paths = versions.superseded(spark, str(tmp_path))
    assert [
        values(spark.read.csv(path, header=True), DURATION) for path in superseded_paths
    ] == [["1.0"], ["2.0"]]


def test_quarantine_publishes_both_tables_only_if_row_counts_reconcile(
    spark, tmp_path, monkeypatch
):
    delivery_df = _create_feed_df(
        spark,
        make_pick(0),
        make_pick(-1),
        make_pick(86400),
        make_pick(pick_end_date=None),
        make_pick(pick_end_date=""),
    )
    accepted_df, rejected_df = deliveries.quarantine(delivery_df, str(tmp_path))
    assert values(accepted_df, DURATION) == [0]
    assert set(values(rejected_df, "reason")) == {
        "negative_duration",
        "day_or_longer",
        "missing_time",
        "unreadable_time",
    }

    published_path = versions.get_current_version_path(spark, str(tmp_path))
    monkeypatch.setattr(
        deliveries.cleaning, "rejected", lambda validated_df: validated_df.limit(1)
    )
    with pytest.raises(RuntimeError, match="don't add up"):
        deliveries.quarantine(delivery_df, str(tmp_path))
    assert versions.get_current_version_path(spark, str(tmp_path)) == published_path


def test_export_loads_atomically_and_replaces_its_previous_rows(spark, tmp_path):
    def load_and_get_durations(*rows):
        deliveries.load_exports_atomically(_create_feed_df(spark, *rows), str(tmp_path))
        return sorted(
            values(deliveries.loaded_exports(spark, str(tmp_path)).read(), DURATION)
        )

    assert load_and_get_durations(
        make_pick(1),
        make_pick(2),
        make_pick(3, TUESDAY),
        make_pick(start=TUESDAY, pick_end_date="?"),
    ) == [1, 2]
    assert load_and_get_durations(make_pick(4), make_pick(3, TUESDAY)) == [3, 4]
    assert load_and_get_durations(make_pick(5), make_pick(pick_end_date="?")) == [3, 4]
    assert load_and_get_durations(make_pick(-1)) == [3]


def test_merge_is_order_independent_and_idempotent(spark, tmp_path):
    early_date = date(2020, 1, 1)
    late_date = date(2020, 2, 1)
    initial_df = create_df(
        spark,
        [make_pick(10 + pick_id, los_pick_id=pick_id) for pick_id in (1, 2, 3, 4)],
    )
    first_df = _create_feed_df(
        spark,
        make_pick(1, los_pick_id=1),
        make_pick(2, los_pick_id=2, export_date=early_date),
        make_pick(5, los_pick_id=5),
    )
    second_df = _create_feed_df(
        spark,
        make_pick(3, los_pick_id=3, export_date=late_date),
        make_pick(-4, los_pick_id=4),
        make_pick(4, los_pick_id=5),
    )
    for name, batches in {
        "forward": [first_df, second_df],
        "backward": [second_df, first_df, second_df],
    }.items():
        latest = deliveries.LatestPicks(spark, str(tmp_path / name))
        latest.initialise(initial_df)
        for batch_df in batches:
            latest.merge(batch_df)
        assert sorted(
            values(
                latest.table.read().transform(valid_picks),
                "los_pick_id",
                DURATION,
                "source",
            )
        ) == [
            (1, 1, "pick_feed"),
            (2, 12, "picks"),
            (3, 3, "pick_feed"),
            (4, 14, "picks"),
            (5, 5, "pick_feed"),
        ]


def test_append_interrupted_before_summary_refresh_can_be_retried(
    spark, tmp_path, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    daily_medians = DailyMedians(spark, str(tmp_path))
    daily_medians.initialise(
        valid_picks(create_df(spark, [make_pick(1), make_pick(8, TUESDAY)]))
    )
    late_df = valid_picks(create_df(spark, [make_pick(2)]))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(KeyedTable, "upsert", raise_interrupted)
        daily_medians.append(late_df, "week-2")
    daily_medians.append(late_df, "week-2")

    assert sorted(values(daily_medians.summary.read())) == [
        (MONDAY.date(), 2, 1, 1.5),
        (TUESDAY.date(), 1, 0, 8.0),
    ]
    rewritten_df = spark.read.parquet(
        versions.get_current_version_path(spark, daily_medians.summary.folder)
    )
    assert values(rewritten_df, "pick_date") == [MONDAY.date()]
    with pytest.raises(DeliveryConflictError, match="week-2"):
        daily_medians.append(valid_picks(create_df(spark, [make_pick(3)])), "week-2")
