"""Tests for parsing numbers, delimited fields and timestamps. The malformed inputs are synthetic."""

import csv
import random
from datetime import datetime, timedelta

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from cartclock.functions.text import number, split_fields, whole_number
from cartclock.functions.times import format_duration, iso_time, log_time
from cartclock.operators import cleaning
from cartclock.schema import DURATION, SUBSECOND
from cartclock.sources.tables import create_small_df
from tests.samples import delivered, create_df, make_pick, settings, values

LOG_TIMESTAMP_CASES = {
    "2020-01-06-13.31.34.467040": datetime(2020, 1, 6, 13, 31, 34, 467040),
    "2020-03-29-02.30.00.000001": datetime(2020, 3, 29, 2, 30, 0, 1),
    "2020-3-29-2.30.0.5": datetime(2020, 3, 29, 2, 30, 0, 5),
    " 02020 - 001 -6- 13 . 31 .034. 0000000000005 ": datetime(
        2020, 1, 6, 13, 31, 34, 5
    ),
    "2020-01-06-13.31.34": datetime(2020, 1, 6),
    "2020-01-06-13:31:34.5": datetime(2020, 1, 6),
    "2020-01-06-1.2.3.4.5": datetime(2020, 1, 6),
    "2020-01-06-": datetime(2020, 1, 6),
    "0001-01-01-00.00.00.000000": datetime(1, 1, 1),
    "9999-12-31-23.59.59.999999": datetime(9999, 12, 31, 23, 59, 59, 999999),
    **dict.fromkeys(
        [
            *(
                None,
                "",
                "2020-01-06",
                "2020-01-06 13:31:34.467040",
                "2020-01-06-13.31.34.5-",
                "2020-01-06-a.b.c.d",
            ),
            *(
                "2020-02-30-00.00.00.000000",
                "2020-2-30-",
                "2020-01-06-24.00.00.000000",
                "2020-1-6-24.0.0.0",
            ),
            *(
                "2020-01-06-13.31.60.000000",
                "2020-01-06-13.31.34.1000000",
                "2020-01-06-13.31.34.",
                "10000-1-1-",
            ),
            *(
                "0000-01-01-00.00.00.000000",
                "+2020-1-6-",
                "2020-1-6-1.2.3.4\n",
                "\t2020-1-6-",
                "\u0662020-1-6-",
            ),
        ]
    ),
}
ISO_TIMESTAMP_CASES = {
    "2020-03-29 02:30:00.5": datetime(2020, 3, 29, 2, 30, 0, 500000),
    "2020-01-06T13:31:34": datetime(2020, 1, 6, 13, 31, 34),
    **dict.fromkeys(
        [
            "2020-01-06",
            "2020-1-6 13:31:34",
            "2020-02-30 00:00:00",
            "2020-01-06 13:31:34Z",
            "########",
        ]
    ),
    **dict.fromkeys(
        ["2020-01-06 13:31:34.1234567", "0000-01-01 00:00:00", "2020-01-06 24:00:00"]
    ),
}
NUMBER_CASES = {
    **{"1": 1.0, " -2.5 ": -2.5, "+.5": 0.5, "3.": 3.0, "1E-2": 0.01},
    **dict.fromkeys(
        [
            "",
            ".",
            "0,25",
            "3 pcs",
            "NaN",
            "Infinity",
            "1e999",
            "1d",
            "0x10",
            "\t1",
            "1e",
        ]
    ),
}
INTEGER_CASES = {
    **{
        "12": 12,
        " 12.00 ": 12,
        "12.": 12,
        "-7": -7,
        "1.2e1": 12,
        "1200e-2": 12,
        ".0": 0,
        "0e99999999999": 0,
    },
    **{
        "9007199254740993.0": 2**53 + 1,
        "9223372036854775807": 2**63 - 1,
        "-9.223372036854775808e18": -(2**63),
    },
    **dict.fromkeys(
        [
            "12.5",
            "12.000000000000000000000001",
            "9223372036854775808",
            "1e19",
            "1e-999999999",
            "NA",
            "",
        ]
    ),
}


def _apply_column_function(spark, function, inputs):
    df = create_small_df(spark, zip(inputs), "text string")
    return df.select(function(F.col("text"))).toArrow().column(0).to_pylist()


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    "function, cases",
    [
        (log_time, LOG_TIMESTAMP_CASES),
        (iso_time, ISO_TIMESTAMP_CASES),
        (number, NUMBER_CASES),
        (whole_number, INTEGER_CASES),
    ],
)
def test_parses_valid_input_and_returns_null_otherwise(spark, function, cases, ansi):
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert dict(zip(cases, _apply_column_function(spark, function, cases))) == cases


def test_split_fields_matches_csv_module(spark):
    rng = random.Random(0)
    lines = [
        "".join(rng.choices('ab ;;""\\', k=rng.randrange(1, 12))) for _ in range(2000)
    ]
    lines.append('"' + 'long ""text"";' * 20_000 + '";end')
    csv.field_size_limit(10**6)
    expected = [next(csv.reader([line], delimiter=";")) for line in lines]
    assert (
        _apply_column_function(spark, lambda line: split_fields(line, ";"), lines)
        == expected
    )


def test_duration_parts_match_timedelta(spark):
    durations = [0, 2, 13.97573, 86399.999999, 86400, -1, -0.000001, 4e9]
    picks_df = create_df(
        spark,
        [
            make_pick(duration, datetime(2020, 3, 29, 1, 59, 59))
            for duration in durations
        ],
    )
    parts = values(
        cleaning.with_duration_parts(picks_df),
        "pick_diff_days",
        DURATION,
        SUBSECOND,
        "under_one_day",
    )
    timedeltas = [timedelta(seconds=duration) for duration in durations]
    assert parts == [
        (
            td.days,
            (td - timedelta(td.days)).total_seconds(),
            td.microseconds,
            td.days == 0,
        )
        for td in timedeltas
    ]
    assert values(cleaning.valid_picks(picks_df), DURATION) == durations[:4]


def test_format_duration_uses_nine_decimal_places(spark):
    formatted_df = spark.range(1).select(
        *(format_duration(F.lit(micros)) for micros in (0, 67_250_000, 86_399_999_999))
    )
    assert formatted_df.first() == (
        "0 days 00:00:00.000000000",
        "0 days 00:01:07.250000000",
        "0 days 23:59:59.999999000",
    )


def test_strict_parsing_raises_on_malformed_timestamp_but_allows_null(spark):
    def parse_end_time(text):
        feed_df = create_df(
            spark, [delivered(make_pick(pick_end_date=text))], "pick_feed"
        )
        return values(cleaning.parse_times(feed_df, strict=True), "pick_end_date")

    assert parse_end_time(None) == [None]
    with pytest.raises(SparkRuntimeException, match="Unreadable time: soon"):
        parse_end_time("soon")
