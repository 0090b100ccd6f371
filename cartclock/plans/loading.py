"""Queries that validate, clean and load incoming data.

Queries that write output accept a ``folder``, which defaults to a new directory under ``spark.checkpoint.dir``.
"""

from pyspark.sql import DataFrame, SparkSession

from cartclock.jobs import deliveries
from cartclock.jobs.daily import DailyMedians
from cartclock.jobs.ingest import load_year
from cartclock.operators import cleaning
from cartclock.plans.inputs import STUDY_YEAR, read_valid_picks
from cartclock.schema import DURATION, END, LOG_COLUMNS, START, SUBSECOND
from cartclock.sources import csv_snapshot, exports
from cartclock.sources.tables import read_table
from cartclock.workspace import generate_output_path


def file_layout_check(
    spark: SparkSession, data_dir: str, exports_folder: str = "data"
) -> DataFrame:
    """Detect schema drift in export files before it produces nulls on load.

    Returns one row per archived file: its missing and unexpected columns, whether its header is standard,
    and the number of lines with fewer or more fields than the header.
    """
    archive = read_table(spark, data_dir, "log_lines")
    return exports.check_layouts(
        exports.filter_archived_export_lines(archive, exports_folder)
    )


def export_snapshot_csv(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Export the valid picks as CSV for downstream tools.

    Returns the data read back from the files, as a consumer would see it. The round trip is lossless,
    except that a box type matching a null marker is read back as null.
    """
    folder = folder or generate_output_path(spark, "csv-snapshot")
    csv_snapshot.write_csv_snapshot(read_valid_picks(spark, data_dir), folder)
    return csv_snapshot.read_csv_snapshot(spark, folder)


def load_study_year(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    year: int = STUDY_YEAR,
) -> DataFrame:
    """Build the snapshot of all years, then read one year back from it as a later session would.

    Picks are assigned to a year by their start timestamp.
    """
    folder = folder or generate_output_path(spark, "snapshot")
    load_year(
        spark, folder, year, rebuild=True, pick_log=read_table(spark, data_dir, "picks")
    )
    return load_year(spark, folder, year)


def parse_log_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's raw timestamp strings alongside their parsed values.

    No rows are dropped, which makes this useful for debugging null timestamps.
    """
    parsed_df = cleaning.parse_times_keeping_text(
        read_table(spark, data_dir, "pick_feed")
    )
    return parsed_df.select("los_pick_id", "start_text", "end_text", START, END)


def clean_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feed rows whose start and end timestamps both parse and fall after the placeholder years.

    Durations are not validated at this stage, so rows with a negative duration are retained.
    """
    parsed_df = cleaning.parse_times(read_table(spark, data_dir, "pick_feed"))
    return cleaning.drop_implausible_times(parsed_df).select(*LOG_COLUMNS)


def pick_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the duration components for every row of the log, including invalid rows.

    Days are floored and seconds hold the remainder, so minus one second is -1 day and 86,399 seconds.
    ``under_one_day`` flags the durations that would pass validation.
    """
    duration_cols = [
        "total_microseconds",
        "pick_diff_days",
        DURATION,
        SUBSECOND,
        "under_one_day",
    ]
    return cleaning.with_duration_parts(read_table(spark, data_dir, "picks")).select(
        "los_pick_id", START, END, *duration_cols
    )


def rejected_picks(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Split the feed into accepted and rejected rows, write both, and return the rejected rows.

    Rejected rows include their raw timestamp strings and the first matching rejection reason, so that they
    can be corrected upstream.
    """
    feed = read_table(spark, data_dir, "pick_feed")
    _, rejected_df = deliveries.quarantine(
        feed, folder or generate_output_path(spark, "quarantine")
    )
    return rejected_df


def strict_export_load(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Load only the daily exports that contain no malformed timestamps.

    Returns one row per export date: its row count, the number of rows with a malformed timestamp, whether
    it was accepted, and its current row count in the target table.
    """
    feed = read_table(spark, data_dir, "pick_feed")
    return deliveries.load_exports_atomically(
        feed, folder or generate_output_path(spark, "loaded-exports")
    )


def upsert_pick_feed(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Upsert the feed into a table holding the latest record for each pick id.

    The first run initializes the table from the pick log before merging the feed. The latest export takes
    precedence, and ``source`` records where each row came from.
    """
    latest_picks = deliveries.LatestPicks(
        spark, folder or generate_output_path(spark, "latest-picks")
    )
    if not latest_picks.table.exists():
        latest_picks.initialise(read_table(spark, data_dir, "picks"))
    latest_picks.merge(read_table(spark, data_dir, "pick_feed"))
    return latest_picks.table.read()


def refresh_daily_medians(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    delivery: str = "pick_feed",
) -> DataFrame:
    """Incrementally refresh the daily median pick duration to account for late-arriving rows.

    The first run initializes the snapshot from the pick log. The feed is then appended and only the affected
    dates are recomputed. ``added_rows`` counts the rows appended from the feed for each date.
    """
    daily_medians = DailyMedians(
        spark, folder or generate_output_path(spark, "daily-medians")
    )
    if not daily_medians.summary.exists():
        daily_medians.initialise(read_valid_picks(spark, data_dir))
    daily_medians.append(
        cleaning.valid_picks(
            cleaning.parse_times(read_table(spark, data_dir, "pick_feed"))
        ),
        delivery,
    )
    return daily_medians.summary.read()
