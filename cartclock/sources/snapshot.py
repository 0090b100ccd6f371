"""The snapshot: all cleaned picks as Parquet, partitioned by start year."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, StringType

from cartclock.operators.cleaning import with_duration
from cartclock.schema import (
    LOG_SCHEMA,
    SNAPSHOT_SCHEMA,
    SNAPSHOT_COLUMNS,
    START,
    extended,
)
from cartclock.sources import delimited, versions
from cartclock.sources.stored import AppendTable

_STORAGE_SCHEMA = extended(
    SNAPSHOT_SCHEMA,
    file_path=StringType(),
    line_kind=StringType(),
    line_text=StringType(),
    reason=StringType(),
    kept=BooleanType(),
    start_year=IntegerType(),
)


class Snapshot:
    """A snapshot stored in one folder.

    Rejected lines are stored in a separate partition of the same table, so a single pass writes both
    valid picks and rejected lines, and every input line is accounted for.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.folder = folder
        self._table = AppendTable(
            spark, folder, _STORAGE_SCHEMA, partition_by=("kept", "start_year")
        )

    def exists(self) -> bool:
        """Return whether a complete snapshot exists."""
        return self._table.exists()

    def replace_with_picks(self, picks_df: DataFrame) -> None:
        """Overwrite the snapshot with a DataFrame of valid picks."""
        partition_cols = {"kept": F.lit(True), "start_year": F.year(START)}
        self._table.replace(
            picks_df.select(*SNAPSHOT_COLUMNS).withColumns(partition_cols)
        )

    def replace_with_lines(self, validated_df: DataFrame) -> None:
        """Overwrite the snapshot with the output of ``parse_and_validate_lines``."""
        self._table.replace(_to_storage_rows(validated_df))

    def append_lines(self, validated_df: DataFrame, delivery: str) -> None:
        """Append the output of ``parse_and_validate_lines``, unless a delivery with that name is already stored."""
        self._table.append(_to_storage_rows(validated_df), delivery)

    def picks(self, year: int | None = None) -> DataFrame:
        """Read all picks, or only the partition for ``year``. Fails if no complete snapshot exists."""
        picks_df = self._table.read().filter("kept")
        if year is not None:
            picks_df = picks_df.filter(F.col("start_year") == year)
        return picks_df.select(*SNAPSHOT_COLUMNS)

    def picks_by_file(self) -> DataFrame:
        """Read the picks loaded so far, if any, with the ``file_path`` of their export."""
        return (
            self._table.read_or_empty()
            .filter("kept")
            .select("file_path", *SNAPSHOT_COLUMNS)
        )

    def set_aside(self) -> DataFrame:
        """Read the file_path, line_text and reason of the rejected data lines."""
        rejected_df = (
            self._table.read()
            .filter(~F.col("kept"))
            .select("file_path", "line_text", "line_kind", "reason")
        )
        return delimited.data_lines(rejected_df, ["file_path", "line_text", "reason"])

    def lines(self) -> DataFrame:
        """Read one row per loaded line, whether valid or rejected."""
        return self._table.read().filter(F.isnotnull("file_path"))


def read_pick_log(spark: SparkSession, path: str) -> DataFrame:
    """Read the log columns from a snapshot folder, or from plain Parquet with parsed timestamps."""
    if versions.is_versioned(spark, path):
        return Snapshot(spark, path).picks().select(*LOG_SCHEMA.names)
    return spark.read.schema(LOG_SCHEMA).parquet(path)


def _to_storage_rows(validated_df: DataFrame) -> DataFrame:
    is_valid = F.isnull("reason")
    columns = {
        "line_text": F.when(~is_valid, F.col("line_text")),
        "kept": is_valid,
        "start_year": F.when(is_valid, F.year(START)),
    }
    return (
        with_duration(validated_df).withColumns(columns).select(*_STORAGE_SCHEMA.names)
    )
