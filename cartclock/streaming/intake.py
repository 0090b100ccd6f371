"""Streaming ingestion of export files and row feeds."""

from pyspark.sql import DataFrame, SparkSession

from cartclock.functions.times import day_of, total_seconds
from cartclock.operators import cleaning
from cartclock.operators.summaries import pick_count
from cartclock.schema import DURATION, START
from cartclock.sources import exports
from cartclock.sources.snapshot import Snapshot
from cartclock.sources.tables import FILES_PER_BATCH
from cartclock.sources.text_files import TextFiles, with_line_order
from cartclock.streaming.sinks import (
    StreamJob,
    start_append_sink,
    start_foreach_batch_sink,
)


def start_export_ingestion(
    spark: SparkSession,
    exports_folder: str,
    snapshot_folder: str,
    trigger_interval: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> StreamJob:
    """Append the valid picks from each new export file to the snapshot, exactly once.

    Exports must land atomically: write each under another suffix, then rename it. The job tracks only the
    files it has ingested itself, not those batch-ingested into the same snapshot. Its output table is the
    snapshot with each pick's ``file_path``. Hidden exports (names starting with ``_`` or ``.``) are discovered
    at startup, then polled for while ``StreamJob.wait`` is running.
    """
    snapshot = Snapshot(spark, snapshot_folder)
    source = exports.get_export_folder(spark, exports_folder)
    mirror_folder = f"{snapshot_folder}/mirror"

    def write_batch(lines_df: DataFrame, delivery_id: str) -> None:
        snapshot.append_lines(
            exports.parse_and_validate_lines(
                TextFiles.of_lines(with_line_order(lines_df))
            ),
            delivery_id,
        )

    source.mirror_hidden(mirror_folder)
    query = start_foreach_batch_sink(
        source.stream(mirror_folder, files_per_batch),
        write_batch,
        snapshot_folder,
        trigger_interval,
    )
    return StreamJob(
        [query],
        snapshot.picks_by_file,
        meanwhile=lambda: source.mirror_hidden(mirror_folder),
    )


def summarize_loads_by_file_and_day(picks: DataFrame) -> DataFrame:
    """Aggregate the output of ``start_export_ingestion`` by file and start date, for source reconciliation."""
    grouped = picks.groupBy("file_path", day_of(START).alias("pick_date"))
    return grouped.agg(pick_count(), total_seconds(DURATION).alias("total_seconds"))


def clean_feed(
    feed: DataFrame, folder: str, trigger_interval: str | None = None
) -> StreamJob:
    """Append a feed's valid picks to ``cleaned``, and invalid rows with their rejection reason to ``quarantine``.

    Each sink has its own checkpoint, so each is complete independently of the other. The job reads ``cleaned``.
    """
    validated_df = cleaning.with_rejection_reason(feed)
    cleaned_job = start_append_sink(
        cleaning.accepted(validated_df), f"{folder}/cleaned", trigger_interval
    )
    quarantine_job = start_append_sink(
        cleaning.rejected(validated_df), f"{folder}/quarantine", trigger_interval
    )
    return StreamJob([*cleaned_job.queries, *quarantine_job.queries], cleaned_job.read)
