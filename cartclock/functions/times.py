"""Wall-clock timestamp and duration expressions, all independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND

_MICROSECOND_INTERVAL = "INTERVAL '0.000001' SECOND"

# These patterns also reject year 0 and second 60, which Spark's own validation accepts.
_YEAR_PATTERN = r" *0*[1-9]\d{0,3} *"
_TWO_DIGITS_PATTERN = r" *0*\d{1,2} *"
_LOG_DATE_PATTERN = rf"\A{_YEAR_PATTERN}-{_TWO_DIGITS_PATTERN}-{_TWO_DIGITS_PATTERN}-"
_LOG_TIME_PATTERN = (
    rf"{_TWO_DIGITS_PATTERN}\.{_TWO_DIGITS_PATTERN}\. *0*[0-5]?\d *\. *0*\d{{1,6}} *\z"
)
_NO_LOG_TIME_PATTERN = r"(?!(?:[^.]*\.){3}[^.]*\z)[^-]*\z"
_PADDED_LOG_TIMESTAMP_PATTERN = r"\A[1-9]\d{3}-\d\d-\d\d-\d\d\.\d\d\.[0-5]\d\.\d{6}\z"
_ISO_TIMESTAMP_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\d[ T]\d\d:\d\d:[0-5]\d(?:\.\d{1,6})?\z"
)


def log_time(text: Column) -> Column:
    """Parse a ``Y-M-D-h.m.s.micros`` log timestamp, returning null if it is malformed or out of range.

    The last component is a microsecond count, so ``.5`` means 5 microseconds. Zero-padding is optional and
    components may be surrounded by spaces. A time part without exactly four components defaults to midnight.
    """
    # Fast path: nearly all timestamps are zero-padded and differ from ISO by three characters. Casting is much faster.
    time_part = F.concat_ws(
        ":", text.substr(12, 2), text.substr(15, 2), text.substr(18, 9)
    )
    iso_text = F.concat_ws(" ", text.substr(1, 10), time_part)
    return F.when(
        text.rlike(_PADDED_LOG_TIMESTAMP_PATTERN), iso_text.try_cast("timestamp_ntz")
    ).otherwise(_parse_lenient_log_time(text))


def _parse_lenient_log_time(text: Column) -> Column:
    date_parts = _split_int_parts(text, "-", 3)
    hour, minute, second, micros = _split_int_parts(
        F.substring_index(text, "-", -1), ".", 4
    )
    zero = F.lit(0)
    seconds_interval = (second * MICROS_PER_SECOND + micros) * F.expr(
        _MICROSECOND_INTERVAL
    )
    timestamp = (
        F.try_make_timestamp_ntz(*date_parts, hour, minute, zero) + seconds_interval
    )
    midnight = F.try_make_timestamp_ntz(*date_parts, zero, zero, zero)
    has_time = text.rlike(_LOG_DATE_PATTERN + _LOG_TIME_PATTERN)
    is_date_only = text.rlike(_LOG_DATE_PATTERN + _NO_LOG_TIME_PATTERN)
    return F.when(has_time, timestamp).when(is_date_only, midnight)


def _split_int_parts(text: Column, separator: str, num_parts: int) -> list[Column]:
    prefixes = (
        F.substring_index(text, separator, length) for length in range(1, num_parts + 1)
    )
    return [
        F.substring_index(prefix, separator, -1).try_cast("int") for prefix in prefixes
    ]


def iso_time(text: Column) -> Column:
    """Parse ``YYYY-MM-DD hh:mm:ss`` with a space or ``T`` separator and up to six fractional digits; otherwise null."""
    return F.when(text.rlike(_ISO_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def year_start(year: int) -> Column:
    """Return the start of a year as a timestamp literal, which allows predicate pushdown."""
    return F.lit(f"{year:04d}-01-01").cast("timestamp_ntz")


def day_of(time_col: str) -> Column:
    """Return the calendar date of a timestamp column."""
    return F.col(time_col).cast("date")


def month_start(time_col: str) -> Column:
    """Truncate a timestamp or date column to the first day of its month."""
    return F.trunc(day_of(time_col), "month")


def elapsed_microseconds(start_col: str, end_col: str) -> Column:
    """Return the wall-clock time from ``start_col`` to ``end_col`` in integer microseconds."""
    return F.call_function(
        "div", F.col(end_col) - F.col(start_col), F.expr(_MICROSECOND_INTERVAL)
    )


def floor_days(micros: Column) -> Column:
    """Convert microseconds to days using floor division, so -1 second becomes -1 day."""
    return F.call_function(
        "div", micros - F.pmod(micros, F.lit(MICROS_PER_DAY)), F.lit(MICROS_PER_DAY)
    )


def format_duration(micros: Column) -> Column:
    """Write a duration like ``0 days 00:01:07.250000000``."""
    micros_of_day = F.pmod(micros, F.lit(MICROS_PER_DAY))
    seconds = F.floor(micros_of_day / MICROS_PER_SECOND)
    components = (F.floor(seconds / 3600), F.floor(seconds / 60) % 60, seconds % 60)
    time_part = F.concat_ws(
        ":", *(F.lpad(component.cast("string"), 2, "0") for component in components)
    )
    nanos = F.lpad((micros_of_day % MICROS_PER_SECOND * 1000).cast("string"), 9, "0")
    return F.concat(
        floor_days(micros).cast("string"), F.lit(" days "), time_part, F.lit("."), nanos
    )


def total_seconds(seconds: Column | str) -> Column:
    """Sum durations in seconds, rounding each to whole microseconds so the total is independent of row order."""
    column = F.col(seconds) if isinstance(seconds, str) else seconds
    return F.sum(F.rint(column * MICROS_PER_SECOND)) / MICROS_PER_SECOND


def mean_seconds(seconds: Column | str) -> Column:
    """Return the mean duration, independent of row order, or null if there are no non-null values."""
    return F.try_divide(total_seconds(seconds), F.count(seconds))
