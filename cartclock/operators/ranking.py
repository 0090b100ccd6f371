"""Running totals, row numbers and top-N selection that stay parallel under heavy data skew."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartclock.operators.skew import (
    GROUP_ROWS,
    broadcast_left_join,
    find_large_groups,
    mark_large_groups,
)
from cartclock.session import get_rows_per_slice
from cartclock.workspace import materialize

_MAX_SLICES = 20_000

SortOrder = Sequence[Column | str]
AmountColumns = Mapping[str, Column]


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    sum_columns: AmountColumns,
    size_as: str | None = None,
    peaks: AmountColumns | None = None,
) -> DataFrame:
    """Add a per-group running sum, including the current row, for each non-null expression in ``sum_columns``.

    Regular groups use a plain window. Large groups are range-partitioned into slices by sort order; each
    slice is windowed separately and offset by the total of the preceding slices. ``size_as`` names an optional
    output column for the group's row count, and ``peaks`` adds a running maximum for each of its expressions.
    """
    large_groups_df = find_large_groups(df, keys)
    peaks = peaks or {}
    if large_groups_df is None:
        totals_df = _running_totals_single_window(
            df, keys, order_by, sum_columns, peaks
        )
    else:
        marked_df = mark_large_groups(df, large_groups_df, keys)
        num_slices = math.ceil(
            large_groups_df.agg(F.sum(GROUP_ROWS)).first()[0]
            / get_rows_per_slice(df.sparkSession)
        )
        skewed_df = marked_df.filter(F.isnotnull(GROUP_ROWS)).drop(GROUP_ROWS)
        sliced_df = _slice(skewed_df, [*keys, *order_by], min(num_slices, _MAX_SLICES))
        regular_totals_df = _running_totals_single_window(
            marked_df.filter(F.isnull(GROUP_ROWS)), keys, order_by, sum_columns, peaks
        )
        totals_df = regular_totals_df.unionByName(
            _running_totals_across_slices(sliced_df, keys, order_by, sum_columns, peaks)
        )
    size_columns = [F.col(GROUP_ROWS).alias(size_as)] if size_as else []
    return totals_df.select(*df.columns, *sum_columns, *peaks, *size_columns)


def with_row_numbers(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    output_column: str,
    size_as: str | None = None,
) -> DataFrame:
    """Add a 1-based row number within each group, as a bigint column."""
    return with_running_totals(df, keys, order_by, {output_column: F.lit(1)}, size_as)


def with_global_rank(df: DataFrame, order_by: SortOrder) -> DataFrame:
    """Add ``place``, a 1-based row number over the entire DataFrame, and sort by it."""
    ranked_df = with_row_numbers(df, [], order_by, "place")
    return ranked_df.withColumn("place", F.col("place").cast("int")).orderBy("place")


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their row number in ``place``.

    For a small ``n``, Spark applies the limit in each task before the shuffle, so group size doesn't
    matter. For a larger ``n``, large groups are ranked across multiple tasks.
    """
    if n > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked_df = with_row_numbers(df, keys, order_by, "place").filter(
            F.col("place") <= n
        )
        return ranked_df.withColumn("place", F.col("place").cast("int"))
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= n)


def build_running_total_columns(
    keys: Sequence[str],
    order_by: SortOrder,
    sum_columns: AmountColumns,
    peaks: AmountColumns,
) -> dict[str, Column]:
    """Return the ``with_running_totals`` columns as plain window expressions, for groups that each fit in one task."""
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_sums = {
        name: F.sum(value).over(running_window) for name, value in sum_columns.items()
    }
    return running_sums | {
        name: F.max(value).over(running_window) for name, value in peaks.items()
    }


def _running_totals_single_window(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    sum_columns: AmountColumns,
    peaks: AmountColumns,
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order_by)
    group_size = F.count("*").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return df.withColumns(
        {
            **build_running_total_columns(keys, order_by, sum_columns, peaks),
            GROUP_ROWS: group_size,
        }
    )


def _slice(df: DataFrame, order_by: SortOrder, num_slices: int) -> DataFrame:
    # Break ties by source partition id, so that long runs of equal rows are also split across slices.
    partitioned_df = df.withColumn(
        "_origin", F.spark_partition_id()
    ).repartitionByRange(num_slices, *order_by, "_origin")
    # Checkpoint the result, or every action would resample the range bounds.
    return materialize(
        partitioned_df.select(*df.columns, F.spark_partition_id().alias("_slice"))
    )


def _running_totals_across_slices(
    sliced_df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    sum_columns: AmountColumns,
    peaks: AmountColumns,
) -> DataFrame:
    slice_keys = [*keys, "_slice"]
    slice_window = Window.partitionBy(*keys).orderBy("_slice")
    preceding_window = slice_window.rowsBetween(Window.unboundedPreceding, -1)
    offset = F.struct(
        *(
            F.sum(F.sum(value)).over(preceding_window).alias(name)
            for name, value in sum_columns.items()
        ),
        *(
            F.max(F.max(value)).over(preceding_window).alias(name)
            for name, value in peaks.items()
        ),
    )
    group_size = F.sum(F.count("*")).over(
        slice_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    # Safe to broadcast: at most one row per slice plus one per large group.
    offsets_df = sliced_df.groupBy(*slice_keys).agg(
        offset.alias("_offset"), group_size.alias(GROUP_ROWS)
    )
    slice_totals_df = broadcast_left_join(
        sliced_df.withColumns(
            build_running_total_columns(slice_keys, order_by, sum_columns, peaks)
        ),
        offsets_df,
        slice_keys,
    )
    running_totals = {
        name: F.col(name) + F.coalesce(F.col("_offset")[name], F.lit(0))
        for name in sum_columns
    }
    running_totals |= {name: F.greatest(name, F.col("_offset")[name]) for name in peaks}
    return slice_totals_df.withColumns(running_totals).drop("_slice", "_offset")
