"""Parsing of delimited text files whose column layout varies between files.

Spark's CSV reader applies one schema to all files by position. This module reads the files as lines instead,
so large files are still split across tasks, and parses each line using the column positions in its own
file's header.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
)

from cartclock.functions.text import null_if_missing, number, split_fields, whole_number
from cartclock.functions.times import iso_time
from cartclock.operators.frames import convert_columns, repeat_rows
from cartclock.operators.skew import join_lookup
from cartclock.sources.text_files import TextFiles
from cartclock.workspace import materialize

_PARSERS = {
    LongType(): whole_number,
    DoubleType(): number,
    TimestampNTZType(): iso_time,
    StringType(): null_if_missing,
}


def parse_lines(text_files: TextFiles, separator: str, schema: StructType) -> DataFrame:
    """Parse every line into file_path, line_text, line_kind and the columns of ``schema``.

    Columns are matched by exact name; for duplicate header names, the first is used. A field is null if
    its file or line lacks it, or if its value is missing or malformed. ``line_kind`` is 'empty', 'header'
    for the first line and any repeats of it, or 'data'.
    """
    position_cols = {name: f"_place_of_{name}" for name in schema.names}
    headers_df = text_files.headers.withColumn(
        "_names", split_fields(F.col("header"), separator)
    )
    layouts_df = headers_df.withColumns(
        {col: F.array_position("_names", name) for name, col in position_cols.items()}
    )
    joined_df = join_lookup(
        text_files.lines.select("file_path", "line_text"),
        materialize(layouts_df.drop("_names")),
        ["file_path"],
    )

    line = F.col("line_text")
    line_kind = (
        F.when(line == "", "empty")
        .when(line == F.col("header"), "header")
        .otherwise("data")
    )
    split_df = joined_df.withColumns(
        {"line_kind": line_kind, "_fields": split_fields(line, separator)}
    )
    raw_fields = (
        F.get("_fields", F.col(col).cast("int") - 1).alias(name)
        for name, col in position_cols.items()
    )
    raw_df = split_df.select("file_path", "line_text", "line_kind", *raw_fields)
    return convert_columns(
        raw_df, {field.name: _PARSERS[field.dataType] for field in schema}
    )


def data_lines(parsed_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``columns`` for each non-empty line after a file's first line, including repeated headers."""
    line_kind = F.col("line_kind")
    header_counts_df = (
        parsed_df.filter(line_kind == "header")
        .groupBy(*parsed_df.columns)
        .agg(F.count("*").alias("_lines"))
    )
    repeated_headers_df = repeat_rows(
        header_counts_df, F.col("_lines") - 1, "_repetition"
    )
    return (
        parsed_df.filter(line_kind == "data")
        .select(*columns)
        .union(repeated_headers_df.select(*columns))
    )


def count_data_lines() -> Column:
    """Return an aggregate expression that counts the rows ``data_lines`` would return for one file."""
    line_kind = F.col("line_kind")
    return F.count_if(line_kind != "empty") - F.max(line_kind == "header").cast("int")
