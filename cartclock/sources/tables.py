"""Unversioned tables. An input table is ``<data_dir>/<name>.parquet``: one file, or a folder of files."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from cartclock.schema import TABLE_SCHEMAS

# Process a backlog in micro-batches of this many files, so that an interruption loses little work.
FILES_PER_BATCH = 10_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int = FILES_PER_BATCH
) -> DataStreamReader:
    """Return a stream reader that processes every new file, regardless of its age."""
    # By default, Spark ignores files more than a week older than the newest file it has seen.
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read an input table as a stream: existing files first, then new files as they arrive."""
    reader = create_file_stream_reader(spark, files_per_batch).schema(
        TABLE_SCHEMAS[name]
    )
    # The file stream source rejects the plain path of a single file, but accepts a glob that matches it.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write rows as Parquet to a path that doesn't exist yet, and return a DataFrame that reads them back."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Convert a few tuples, such as model coefficients, to a DataFrame that needs no Python worker."""
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )
