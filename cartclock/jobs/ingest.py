"""Jobs that build the snapshot from raw exports or a pick log, and load existing snapshots."""

import logging

from pyspark.sql import DataFrame, SparkSession

from cartclock.operators.cleaning import valid_picks
from cartclock.schema import CSV_SNAPSHOT_SCHEMA
from cartclock.sources import exports
from cartclock.sources.csv_snapshot import parse_saved_snapshots
from cartclock.sources.delimited import data_lines
from cartclock.sources.snapshot import Snapshot
from cartclock.workspace import stage

log = logging.getLogger(__name__)


def ingest_exports(
    spark: SparkSession, exports_folder: str, snapshot_folder: str
) -> DataFrame:
    """Overwrite the snapshot with the valid picks in a folder of exports, then read it back and return it.

    All other lines are quarantined with a rejection reason. Per-file counts and the total are logged.
    """
    snapshot = Snapshot(spark, snapshot_folder)
    snapshot.replace_with_lines(
        exports.parse_and_validate_lines(
            exports.get_export_folder(spark, exports_folder).read()
        )
    )
    report_df = exports.summarise_files(snapshot.lines()).select(
        "file_path", "data_lines", "kept_rows"
    )
    pick_count = file_count = 0
    for file_stats in report_df.sortWithinPartitions("file_path").toLocalIterator():
        log.info("Read %s: %d data lines, %d picks kept", *file_stats)
        pick_count = pick_count + file_stats.kept_rows
        file_count = file_count + 1
    log.info("The snapshot holds %d picks from %d files", pick_count, file_count)
    return snapshot.picks()


def load_year(
    spark: SparkSession,
    snapshot_folder: str,
    year: int,
    rebuild: bool = False,
    pick_log: DataFrame | None = None,
) -> DataFrame:
    """Return the snapshot's picks that start in ``year``, and log the row count across all years.

    With ``rebuild``, the snapshot is first overwritten with the valid picks of ``pick_log``. Otherwise only
    the snapshot is read, and ``NotPublishedError`` is raised if it is missing or partially written.
    """
    snapshot = Snapshot(spark, snapshot_folder)
    if rebuild:
        if pick_log is None:
            raise ValueError("Rebuilding the snapshot needs the pick log")
        snapshot.replace_with_picks(valid_picks(pick_log))
    log.info("The snapshot holds %d picks of all years", snapshot.picks().count())
    return snapshot.picks(year)


def reload_saved_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Load all CSV snapshots under ``folder`` into one typed DataFrame, and log its row count.

    Nothing is cleaned or recomputed, so manual edits are preserved.
    """
    parsed_df = stage(parse_saved_snapshots(spark, folder).drop("line_text"))
    snapshot_df = data_lines(parsed_df, CSV_SNAPSHOT_SCHEMA.names)
    log.info("Reloaded %d rows from %s", snapshot_df.count(), folder)
    return snapshot_df
