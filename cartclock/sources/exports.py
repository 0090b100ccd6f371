"""Raw pick exports: the semicolon-separated ``.csv`` files at the top level of a folder."""

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartclock.functions.text import split_fields
from cartclock.operators.cleaning import with_rejection_reason
from cartclock.schema import LOG_COLUMNS, RAW_LOG_SCHEMA, START
from cartclock.sources import delimited
from cartclock.sources.text_files import TextFiles, TextFolder

SEPARATOR = ";"
SUFFIX = ".csv"


def get_export_folder(spark: SparkSession, folder: str) -> TextFolder:
    """Return a ``TextFolder`` for batch or streaming reads of a folder's exports."""
    return TextFolder(spark, folder, SUFFIX)


def filter_archived_export_lines(archive_df: DataFrame, folder: str) -> DataFrame:
    """Filter the archived lines of a whole folder tree to those of the exports directly in ``folder``."""
    return archive_df.filter(
        F.col("file_path").rlike(rf"\A{re.escape(folder)}/[^/]*{re.escape(SUFFIX)}\z")
    )


def parse_raw_picks(text_files: TextFiles) -> DataFrame:
    """Return one typed row per data line, with its ``file_path``. Timestamps stay strings and no rows are dropped."""
    return delimited.data_lines(
        delimited.parse_lines(text_files, SEPARATOR, RAW_LOG_SCHEMA),
        ["file_path", *LOG_COLUMNS],
    )


def parse_and_validate_lines(text_files: TextFiles) -> DataFrame:
    """Parse and validate all lines, including headers and empty lines. A null ``reason`` marks the valid picks."""
    line_kind = F.col("line_kind")
    reason = F.coalesce("reason", F.when(line_kind != "data", line_kind))
    return with_rejection_reason(
        delimited.parse_lines(text_files, SEPARATOR, RAW_LOG_SCHEMA)
    ).withColumn("reason", reason)


def summarise_files(validated_df: DataFrame) -> DataFrame:
    """Return each file's data line count, valid pick count, and earliest and latest start of a valid pick."""
    valid_start = F.when(F.isnull("reason"), F.col(START))
    return validated_df.groupBy("file_path").agg(
        delimited.count_data_lines().alias("data_lines"),
        F.count(valid_start).alias("kept_rows"),
        F.min(valid_start).alias("first_start"),
        F.max(valid_start).alias("last_start"),
    )


def check_layouts(lines_df: DataFrame) -> DataFrame:
    """Compare each file's header with the log columns, and count lines with fewer or more fields than the header.

    One scan is enough: lines are aggregated by field count, and only the aggregates are compared with the header.
    """
    line = F.col("line_text")
    counts_df = lines_df.groupBy(
        "file_path", F.size(split_fields(line, SEPARATOR)).alias("fields")
    ).agg(
        F.count_if(line != "").alias("lines"),
        F.min(F.struct("line_no", "line_text")).alias("earliest"),
    )
    header = F.min("earliest").over(Window.partitionBy("file_path")).line_text
    layouts_df = counts_df.withColumn("header", header).withColumn(
        "names", split_fields(F.col("header"), SEPARATOR)
    )

    header_names = F.col("names")
    expected_names = F.lit(list(LOG_COLUMNS))
    field_count_diff = F.col("fields") - F.size(header_names)
    return layouts_df.groupBy(
        "file_path",
        F.size(header_names).alias("header_fields"),
        F.array_except(expected_names, header_names).alias("missing_columns"),
        F.filter(header_names, lambda name: ~name.isin("", *LOG_COLUMNS)).alias(
            "unknown_columns"
        ),
        (
            (header_names == expected_names)
            | (header_names == F.array_append(expected_names, ""))
        ).alias("standard"),
    ).agg(
        F.sum(F.when(field_count_diff < 0, F.col("lines")).otherwise(0)).alias(
            "short_lines"
        ),
        F.sum(F.when(field_count_diff > 0, F.col("lines")).otherwise(0)).alias(
            "long_lines"
        ),
    )
