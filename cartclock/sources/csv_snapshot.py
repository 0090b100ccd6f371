"""The snapshot in CSV format, for tools that don't read Parquet.

Each file has a header and contains an unnamed row index, the log columns with ISO timestamps, and the
duration as text, as its sub-second part and in seconds.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from cartclock.functions.text import null_if_missing
from cartclock.functions.times import format_duration, elapsed_microseconds
from cartclock.schema import CSV_SNAPSHOT_SCHEMA, END, START
from cartclock.session import get_max_task_rows
from cartclock.sources import delimited, versions
from cartclock.sources.text_files import TextFolder

# Spark's defaults would truncate timestamps to milliseconds, trim whitespace and escape quotes with a backslash.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def write_csv_snapshot(picks_df: DataFrame, folder: str) -> str:
    """Publish valid picks as the folder's snapshot, replacing any previous one, and return its path.

    External tools are not version-aware, so superseded snapshots are archived where their readers skip them.
    """
    formatted_df = picks_df.withColumn(
        "pick_diff", format_duration(elapsed_microseconds(START, END))
    )
    indexed_df = formatted_df.select(
        F.monotonically_increasing_id().alias(""), *CSV_SNAPSHOT_SCHEMA.names
    )
    with versions.publish(picks_df.sparkSession, folder) as path:
        # Fields may contain line breaks, so the files aren't splittable and each must be small enough for one task.
        indexed_df.write.options(
            **_CSV_OPTIONS, maxRecordsPerFile=get_max_task_rows(picks_df.sparkSession)
        ).csv(path)
    versions.archive_superseded_versions(picks_df.sparkSession, folder)
    return path


def read_csv_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Read the latest snapshot published by ``write_csv_snapshot``. The schema is known, so one scan is enough."""
    schema = StructType([StructField("", LongType()), *CSV_SNAPSHOT_SCHEMA.fields])
    df = (
        spark.read.schema(schema)
        .options(**_CSV_OPTIONS, multiLine=True)
        .csv(versions.get_current_version_path(spark, folder))
    )
    return df.select(*CSV_SNAPSHOT_SCHEMA.names).withColumn(
        "box_type", null_if_missing(F.col("box_type"))
    )


def parse_saved_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Parse every line of every file under ``folder``, including files written or edited externally.

    Columns are matched by name in each file, and missing or malformed fields are null. If the folder
    is managed by ``write_csv_snapshot``, only the current version is read.
    """
    path = (
        versions.get_current_version_path(spark, folder)
        if versions.is_versioned(spark, folder)
        else folder
    )
    return delimited.parse_lines(
        TextFolder(spark, path, recursive=True).read(), ",", CSV_SNAPSHOT_SCHEMA
    )
