"""Helpers for building small test inputs. All rows are synthetic, and many are deliberately corrupted."""

import random
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from cartclock.schema import END, LOG_COLUMNS, START, TABLE_SCHEMAS

HEADER = ";".join(LOG_COLUMNS)
MONDAY = datetime(2020, 1, 6, 8)


def make_pick(
    seconds: float = 5.0, start: datetime = MONDAY, **columns: object
) -> dict:
    """Return a pick log row, with keyword arguments overriding the default column values."""
    defaults = dict(
        los_pick_id=1,
        los_order_id=10,
        art_id=100,
        to_pick=1.0,
        weight=0.5,
        volume=200.0,
        tour_id=7,
    )
    times = {
        START: start,
        END: start + timedelta(seconds=seconds),
        "export_date": start.date() + timedelta(1),
    }
    return {
        **defaults,
        "box_position_on_cart": 3.0,
        "box_type": "RED",
        **times,
        **columns,
    }


def is_duration_outlier(row: dict) -> bool:
    return bool(row[START] and row[END]) and timedelta(minutes=10) <= row[END] - row[
        START
    ] < timedelta(days=1)


def delivered(row: dict) -> dict:
    """Convert a row to the feed format, with timestamps as log-formatted strings."""
    timestamps = {
        name: f"{row[name]:%Y-%m-%d-%H.%M.%S.%f}"
        for name in (START, END)
        if isinstance(row[name], datetime)
    }
    return {**row, **timestamps}


def export_line(
    row: dict, columns: Sequence[str] = LOG_COLUMNS, separator: str = ";"
) -> str:
    """Serialize a row as a delimited line of an export file."""
    fields = (
        "" if value is None else str(value)
        for value in map(delivered(row).get, columns)
    )
    return separator.join(
        '"{}"'.format(f.replace('"', '""')) if separator in f or '"' in f else f
        for f in fields
    )


def create_arrow_table(table_name: str, rows: Sequence[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(TABLE_SCHEMAS[table_name]))


def create_df(
    spark: SparkSession, rows: Sequence[dict], table_name: str = "picks"
) -> DataFrame:
    return spark.createDataFrame(
        create_arrow_table(table_name, rows), TABLE_SCHEMAS[table_name]
    )


def add_parquet_file(folder: Path, table_name: str, rows: Sequence[dict]) -> None:
    """Append one Parquet file to a table in a data directory."""
    table_dir = folder / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        create_arrow_table(table_name, rows),
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
    )


def write_tables(folder: Path, files: int = 1, **tables: Sequence[dict]) -> str:
    """Write all tables to a data directory as Parquet. Omitted tables are written empty."""
    for table_name in TABLE_SCHEMAS:
        for part in range(files):
            add_parquet_file(
                folder, table_name, tables.get(table_name, [])[part::files]
            )
    return str(folder)


def write_lines(path: Path, lines: Sequence[str], line_ending: str = "\n") -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(line + line_ending for line in lines).encode())


def values(df: DataFrame, *columns: str) -> list:
    """Collect rows as tuples, or as scalars for a single column, preserving row order."""
    return [
        tuple(row) if len(row) > 1 else row[0]
        for row in df.select(*columns or "*").collect()
    ]


@contextmanager
def settings(spark: SparkSession, changed: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the Spark session configuration, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in changed}
    for key, value in changed.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def generate_edge_case_tables() -> dict[str, list[dict]]:
    """Generate all five tables with hot keys, duplicates (a third of the picks), ties, nulls and boundary values."""
    rng = random.Random(1)
    picks = [_generate_edge_case_pick(rng, index) for index in range(1200)]
    picks += [
        make_pick(
            4.25,
            datetime(2020, 2, 3, 9),
            los_pick_id=5,
            los_order_id=3,
            art_id=2,
            tour_id=4,
        )
    ] * 600
    feed = [
        _maybe_corrupt_timestamp(rng, delivered(_generate_edge_case_pick(rng, index)))
        for index in range(1100, 1400)
    ]
    feed += [{**delivered(row), "weight": 9.0} for row in picks[:20]] + feed[:5] * 20
    durations = [
        None,
        -1.0,
        0.0,
        2.0,
        3.0,
        9.0,
        10.0,
        11.0,
        12.5,
        18.0,
        20.0,
        22.0,
        40.0,
        46.0,
    ]
    estimates = [
        dict(
            estimate_id=index,
            estimator=rng.choice(["flat", "flat", "Flat", "by weight"]),
            pick_date=rng.choice([None, date(2020, 3, 29), date(2020, 3, 30)]),
            box_type=rng.choice([None, "RED", "RED "]),
            true_seconds=rng.choice(
                [*durations, *(rng.uniform(0, 50) for _ in range(8))]
            ),
            predicted_seconds=rng.choice(durations),
        )
        for index in range(900)
    ]
    rng.shuffle(picks)
    return dict(
        picks=picks,
        pick_feed=feed,
        time_estimates=estimates + estimates[:50],
        **_generate_edge_case_lines(picks, feed),
    )


def _generate_edge_case_pick(rng: random.Random, index: int) -> dict:
    edge_case_starts = [
        datetime(2020, 3, 29, 1, 59, 59),
        datetime(2020, 3, 29, 2, 30),
        datetime(2020, 10, 25, 2, 59, 59),
        datetime(2020, 12, 31, 23, 59, 59),
        datetime(2019, 12, 31, 23, 59, 59),
        datetime(2000, 12, 31, 23, 59, 59),
        datetime(2001, 1, 1),
        datetime(1900, 1, 1),
    ]
    start = MONDAY + timedelta(days=rng.randrange(60), minutes=rng.randrange(5))
    quantity = rng.choice([1.0, 1.0, 1.0, 2.0, 3.0, 4.0, 9.0, 0.0, -1.0, 2.5])
    seconds = rng.lognormvariate(1 + quantity / 4, 0.3)
    if rng.random() < 0.1:
        seconds = rng.choice(
            [0, 2, 2.000001, 5, 600, 615, 1800, 86399.999999, 86400, -1, -90000]
        )
    row = make_pick(
        seconds,
        rng.choice(edge_case_starts) if rng.random() < 0.08 else start,
        los_pick_id=2**33 + index - (rng.random() < 0.05),
        los_order_id=rng.choice([1, rng.randrange(500)]),
        art_id=rng.choice([1, 1, 1, 2, 3, rng.randrange(300)]),
        tour_id=rng.choice([1, rng.randrange(200)]),
        to_pick=quantity,
        weight=rng.choice([0.5, 1.5, 2.5, -0.2, round(rng.expovariate(0.2), 3)]),
        volume=rng.choice([1.0, 3.0, 0.0, round(rng.expovariate(0.002), 2)]),
        box_position_on_cart=float(rng.randrange(1, 25)),
        box_type=rng.choice(
            ["RED", "RED", "red", " RED", "GRÜN", "GRU\u0308N", 'a;"b",c.d`', "", "NA"]
        ),
    )
    return {
        name: None if name in LOG_COLUMNS and rng.random() < 0.02 else value
        for name, value in row.items()
    }


def _maybe_corrupt_timestamp(rng: random.Random, row: dict) -> dict:
    malformed_timestamps = [
        "",
        "2020-02-30-00.00.00.0",
        "2020-01-06",
        " 2020-1-6-8.0.3.5 ",
        "2020-01-06-",
        "2020-01-06-8.0.60.0",
    ]
    return (
        {**row, rng.choice([START, END]): rng.choice(malformed_timestamps)}
        if rng.random() < 0.1
        else row
    )


def _generate_edge_case_lines(
    picks: list[dict], feed: list[dict]
) -> dict[str, list[dict]]:
    reordered_columns = ["aisle", *reversed(LOG_COLUMNS[1:]), "art_id", "aisle"]
    exports = {
        "data/plain 1+1.csv": [
            HEADER,
            *map(export_line, feed[:150]),
            "",
            HEADER,
            "  ",
            "1.2e1;12.5;x;0,25;3 pcs",
        ],
        "data/reordered.csv": [
            ";".join(reordered_columns),
            *(export_line(row, reordered_columns) + ";x" for row in feed[100:250]),
        ],
        "data/only header.csv": [HEADER + ";"],
        "data/no header.csv": ["", export_line(feed[0]), ""],
        "data/_late.csv": [HEADER, export_line(feed[1])],
        "data/.dotted.csv": [HEADER, export_line(feed[2]), "1;2"],
        "data/old/plain.csv": [HEADER, export_line(feed[0])],
        "data/other.CSV": [HEADER, export_line(feed[0])],
    }
    columns = ["", *LOG_COLUMNS, "pick_diff_seconds"]
    snapshot_rows = [
        {**row, START: str(row[START]), END: str(row[END]).replace(" ", "T")}
        for row in picks[:100]
    ]
    snapshots = {
        "a/b/saved.txt": [
            ",".join(columns),
            *(export_line(row, columns, ",") for row in snapshot_rows),
            "7,12.0",
        ]
    }
    return {
        table_name: [
            dict(file_path=path, line_no=line_no, line_text=line)
            for path, lines in files.items()
            for line_no, line in enumerate(lines, start=1)
        ]
        for table_name, files in (("log_lines", exports), ("snapshot_lines", snapshots))
    }
