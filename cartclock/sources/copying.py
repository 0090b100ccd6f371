"""Parallel file copying on the executors, so that the driver handles only file paths."""

import logging
import uuid
from collections.abc import Iterable, Iterator, Mapping

import pyarrow as pa
from pyarrow.fs import FileSystem, copy_files
from pyspark.sql import DataFrame, SparkSession

from cartclock.sources import files
from cartclock.sources.tables import create_small_df

log = logging.getLogger(__name__)

# Arrow doesn't use Hadoop's object store endpoints and credentials, so it might connect to the wrong store.
_ARROW_SCHEMES = ("file:", "hdfs:")


def copy_missing_files(
    spark: SparkSession, target_by_source: Mapping[str, str], via: str
) -> None:
    """Copy each source file to its target, skipping targets that already exist.

    Each copy is staged under a hidden name in the folder ``via``, so the target appears atomically, and only once
    if a task is retried. Files that the executors can't open are copied by the driver's Hadoop client instead.
    """
    pending_sources = [
        source
        for source, target in target_by_source.items()
        if not files.exists(spark, target)
    ]
    if not pending_sources:
        return
    files.make_folder(spark, via)
    resolved_sources = [
        (source, *files.resolve(spark, source)) for source in pending_sources
    ]
    sources_df = create_small_df(
        spark, resolved_sources, "source string, store string, path string"
    )
    for source, temp_name, error_message in _copy_on_executors(
        sources_df, *files.resolve(spark, via)
    ).collect():
        if error_message is None:
            files.move(spark, f"{via}/{temp_name}", target_by_source[source])
        else:
            log.warning(
                "A task could not copy %s, so the session does: %s",
                source,
                error_message,
            )
            files.copy_if_absent(
                spark, source, target_by_source[source], via=f"{via}/{temp_name}"
            )


def _copy_on_executors(sources_df: DataFrame, dest_uri: str, folder: str) -> DataFrame:
    """Copy each ``source`` into ``folder``, returning the copy's ``name`` and any error message as ``problem``."""

    def copy_file(source_uri: str, path: str, name: str) -> str | None:
        if not (
            source_uri.startswith(_ARROW_SCHEMES)
            and dest_uri.startswith(_ARROW_SCHEMES)
        ):
            return f"only Hadoop can copy from {source_uri} to {dest_uri}"
        try:
            copy_files(
                path,
                f"{folder}/{name}",
                FileSystem.from_uri(source_uri)[0],
                FileSystem.from_uri(dest_uri)[0],
            )
        except (OSError, pa.ArrowException) as error:
            return str(error)
        return None

    def copy_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                temp_name = f"_{uuid.uuid4().hex}"
                errors = pa.array(
                    [copy_file(row["store"], row["path"], temp_name)], pa.string()
                )
                yield pa.record_batch(
                    {"source": [row["source"]], "name": [temp_name], "problem": errors}
                )

    return sources_df.mapInArrow(
        copy_partition, "source string, name string, problem string"
    )
