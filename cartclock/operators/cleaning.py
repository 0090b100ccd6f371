"""Parse logged timestamps, validate picks and compute their durations.

A pick is valid if both timestamps are in 2001 or later (earlier years are placeholders) and its duration is
at least zero and under 24 hours. Duplicate rows and rows with nulls in other columns are kept.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartclock.functions.times import (
    MICROS_PER_DAY,
    MICROS_PER_SECOND,
    elapsed_microseconds,
    log_time,
    year_start,
    floor_days,
)
from cartclock.operators.frames import convert_columns
from cartclock.schema import DURATION, END, START, SUBSECOND

FIRST_YEAR = 2001

_TIME_TEXTS = {START: "start_text", END: "end_text"}


def parse_times(
    rows: DataFrame,
    columns: Sequence[str] = (START, END),
    parser: Callable[[Column], Column] = log_time,
    strict: bool = False,
) -> DataFrame:
    """Parse string columns as timestamps. Unparseable values become null, or fail the job if ``strict``."""

    def parse_or_fail(text: Column) -> Column:
        parse_error = F.raise_error(F.concat(F.lit("Unreadable time: "), text))
        return F.when(text.isNotNull(), F.coalesce(parser(text), parse_error))

    return convert_columns(
        rows, dict.fromkeys(columns, parse_or_fail if strict else parser)
    )


def parse_times_keeping_text(rows: DataFrame) -> DataFrame:
    """Parse the start and end times, keeping the raw strings in ``start_text`` and ``end_text``."""
    return parse_times(
        rows.withColumns(
            {text_col: F.col(time_col) for time_col, text_col in _TIME_TEXTS.items()}
        )
    )


def drop_implausible_times(rows: DataFrame) -> DataFrame:
    """Drop rows whose start or end time is null or before 2001."""
    return rows.filter(
        (F.col(START) >= year_start(FIRST_YEAR))
        & (F.col(END) >= year_start(FIRST_YEAR))
    )


def keep_under_one_day(rows: DataFrame) -> DataFrame:
    """Keep picks with a non-negative duration under 24 hours. They may cross midnight."""
    return rows.filter(
        (F.col(END) >= F.col(START))
        & (elapsed_microseconds(START, END) < MICROS_PER_DAY)
    )


def with_duration(rows: DataFrame) -> DataFrame:
    """Add the duration modulo one day, in seconds, and its sub-second part, in microseconds."""
    micros_within_day = F.pmod(elapsed_microseconds(START, END), F.lit(MICROS_PER_DAY))
    return rows.withColumns(
        {
            SUBSECOND: micros_within_day % MICROS_PER_SECOND,
            DURATION: micros_within_day / MICROS_PER_SECOND,
        }
    )


def with_duration_parts(rows: DataFrame) -> DataFrame:
    """Add all duration columns to uncleaned rows, whose durations may be negative or span several days.

    Days are rounded down, so minus one second is minus one day plus 86,399 seconds.
    """
    micros = elapsed_microseconds(START, END)
    return with_duration(rows).withColumns(
        {
            "pick_diff": F.col(END) - F.col(START),
            "total_microseconds": micros,
            "pick_diff_days": floor_days(micros),
            "under_one_day": floor_days(micros).eqNullSafe(0),
        }
    )


def valid_picks(rows: DataFrame) -> DataFrame:
    """Filter rows with parsed timestamps to valid picks, and add their durations."""
    return (
        rows.transform(drop_implausible_times)
        .transform(keep_under_one_day)
        .transform(with_duration)
    )


def filter_by_year(picks: DataFrame, year: int) -> DataFrame:
    """Keep the picks that start in the given calendar year."""
    return picks.filter(
        (F.col(START) >= year_start(year)) & (F.col(START) < year_start(year + 1))
    )


def filter_positive_duration(picks: DataFrame) -> DataFrame:
    """Drop zero durations, for which the logarithm and percentage error are undefined."""
    return picks.filter(F.col(DURATION) > 0)


def has_unreadable_time() -> Column:
    """Return whether a row from ``parse_times_keeping_text`` has a timestamp that failed to parse."""
    start_failed, end_failed = (
        F.isnotnull(text_col) & F.isnull(time_col)
        for time_col, text_col in _TIME_TEXTS.items()
    )
    return start_failed | end_failed


def with_rejection_reason(raw_df: DataFrame) -> DataFrame:
    """Parse raw timestamps and add ``reason``: the first validation rule a row fails, or null if it is valid."""
    reason = (
        F.when(F.isnull("start_text") | F.isnull("end_text"), "missing_time")
        .when(has_unreadable_time(), "unreadable_time")
        .when(F.least(START, END) < year_start(FIRST_YEAR), "early_year")
        .when(F.col(END) < F.col(START), "negative_duration")
        .when(elapsed_microseconds(START, END) >= MICROS_PER_DAY, "day_or_longer")
    )
    return parse_times_keeping_text(raw_df).withColumn("reason", reason)


def accepted(flagged_df: DataFrame) -> DataFrame:
    """Return the valid rows from ``with_rejection_reason``, with parsed timestamps and durations."""
    return with_duration(
        flagged_df.filter(F.isnull("reason")).drop("reason", *_TIME_TEXTS.values())
    )


def rejected(flagged_df: DataFrame) -> DataFrame:
    """Return the invalid rows from ``with_rejection_reason``, with their raw values and the rejection reason."""
    restored_df = flagged_df.withColumns(
        {time_col: F.col(text_col) for time_col, text_col in _TIME_TEXTS.items()}
    )
    return restored_df.filter(F.isnotnull("reason")).drop(*_TIME_TEXTS.values())
