"""Exact interpolated quantiles for groups of any size.

Spark's built-in ``percentile`` holds all of a group's distinct values in one task's memory. Here a
regular group is sorted by one task, which can spill to disk. A large group is first compressed without
shuffling its rows: a histogram identifies the few buckets that contain the quantile positions, and every
other bucket is replaced by a single weighted row, which preserves those positions. Buckets that are still
too large are subdivided. Two histogram passes are enough for about a trillion smoothly distributed values.
"""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartclock.operators.frames import merge_on_keys
from cartclock.operators.skew import (
    GROUP_ROWS,
    broadcast_left_join,
    find_large_groups,
    mark_large_groups,
)
from cartclock.session import get_max_task_rows
from cartclock.workspace import materialize

# The first histogram uses fixed-width buckets on a log scale, so no scan is needed to choose its bounds.
_BUCKETS_PER_LOG_UNIT = 256
_MIN_LOG = -750
# Later histograms split a bucket into equal-width sub-buckets.
_SUB_BUCKETS = 4096


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    fractions: Mapping[str, float],
    weight_column: str | None = None,
    count_as: str | None = None,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Return one row per group that has a non-null value, with one quantile column per entry of ``fractions``.

    Quantile q is linearly interpolated at position q*(n-1) of the n sorted values. ``weight_column``
    holds each value's frequency, and ``count_as`` names an optional output column for n. ``sizes`` can
    supply each group's ``GROUP_ROWS``, which avoids the scan that detects large groups.
    """
    if not all(0 <= fraction <= 1 for fraction in fractions.values()):
        raise ValueError(
            f"Quantile fractions must lie between 0 and 1: {dict(fractions)}"
        )
    values_df = df.filter(F.isnotnull(value_column)).select(
        *keys,
        F.col(value_column).cast("double").alias("_value"),
        (F.col(weight_column) if weight_column else F.lit(1))
        .cast("bigint")
        .alias("_weight"),
    )
    large_groups_df = (
        find_large_groups(values_df, keys)
        if sizes is None
        else find_large_groups(sizes, keys, GROUP_ROWS)
    )
    if large_groups_df is not None:
        values_df = _compress_large_groups(
            values_df, large_groups_df, keys, list(fractions.values())
        )
    count_aggs = [F.sum("_weight").alias(count_as)] if count_as else []
    quantile_aggs = [
        _interpolate(fraction).alias(name) for name, fraction in fractions.items()
    ]
    return (
        _with_cumulative_weights(values_df, keys, "_value")
        .groupBy(*keys)
        .agg(*count_aggs, *quantile_aggs)
    )


def compute_quantile(
    df: DataFrame, value_column: str, fraction: float, weight_column: str | None = None
) -> float | None:
    """Return an exact quantile of an entire column, or None if it has no non-null values."""
    row = exact_quantiles(
        df, [], value_column, {"quantile": fraction}, weight_column
    ).first()
    return row["quantile"]


def aggregate_with_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    fractions: Mapping[str, float],
    *aggregates: Column,
) -> DataFrame:
    """Return one row per group with ``aggregates``, followed by exact quantiles of ``value_column``."""
    aggregated_df = materialize(
        df.groupBy(*keys).agg(*aggregates, F.count(value_column).alias(GROUP_ROWS))
    )
    return merge_on_keys(
        keys,
        aggregated_df.drop(GROUP_ROWS),
        exact_quantiles(df, keys, value_column, fractions, sizes=aggregated_df),
    )


def _with_cumulative_weights(
    df: DataFrame, keys: Sequence[str], order_by: str
) -> DataFrame:
    """Add ``_through``, the cumulative weight including the current row, and ``_total``, the group's total weight."""
    window = Window.partitionBy(*keys).orderBy(order_by)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return df.withColumns(
        {
            "_through": F.sum("_weight").over(running_window),
            "_total": F.sum("_weight").over(full_window),
        }
    )


def _quantile_position(fraction: float) -> Column:
    return float(fraction) * (F.col("_total") - 1)


def _interpolate(fraction: float) -> Column:
    position = _quantile_position(fraction)
    lower, upper = (
        F.min(F.when(F.col("_through") > index, F.col("_value")))
        for index in (F.floor(position), F.ceil(position))
    )
    upper_weight = F.max(position - F.floor(position))
    return F.when(lower == upper, lower).otherwise(
        lower * (1 - upper_weight) + upper * upper_weight
    )


def _compress_large_groups(
    values_df: DataFrame,
    large_groups_df: DataFrame,
    keys: Sequence[str],
    fractions: list[float],
) -> DataFrame:
    """Compress each large group into weighted values that fit in one task, preserving the requested quantiles."""
    value = F.col("_value")
    low = F.col("_low")
    high = F.col("_high")
    log_bucket = F.signum(value) * F.floor(
        (F.log(F.abs(value)) - _MIN_LOG) * _BUCKETS_PER_LOG_UNIT
    )
    marked_df = mark_large_groups(values_df, large_groups_df, keys).withColumn(
        "_cell", log_bucket
    )

    buckets_df = _flag_unresolved_buckets(
        _build_histogram(marked_df.filter(F.isnotnull(GROUP_ROWS)), keys),
        keys,
        fractions,
    )
    while True:
        # Safe to broadcast: at most two buckets per fraction and large group.
        unresolved_df = buckets_df.filter("_open").select(
            *keys, "_cell", "_low", "_high"
        )
        joined_df = broadcast_left_join(
            marked_df, unresolved_df, [*keys, "_cell"], value.between(low, high)
        )
        resolved_df = buckets_df.filter(~F.col("_open")).drop("_open")
        if _fits_one_task(buckets_df, keys):
            break
        sub_bucket = F.floor((value - low) / (high - low) * _SUB_BUCKETS)
        sub_buckets_df = _build_histogram(
            joined_df.filter(low.isNotNull()), keys, low.alias("_parent"), sub_bucket
        )
        buckets_df = _flag_unresolved_buckets(
            resolved_df.unionByName(sub_buckets_df), keys, fractions
        )

    uncompressed_df = joined_df.filter(F.isnull(GROUP_ROWS) | low.isNotNull()).select(
        *values_df.columns
    )
    return uncompressed_df.unionByName(
        resolved_df.select(*keys, low.alias("_value"), "_weight")
    )


def _build_histogram(
    values_df: DataFrame, keys: Sequence[str], *sub_bucket_keys: Column
) -> DataFrame:
    aggregates = {
        "_low": F.min("_value"),
        "_high": F.max("_value"),
        "_weight": F.sum("_weight"),
    }
    buckets_df = values_df.groupBy(*keys, "_cell", *sub_bucket_keys).agg(
        F.count("*").alias("_rows"),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )
    return buckets_df.select(*keys, "_cell", "_rows", *aggregates)


def _flag_unresolved_buckets(
    buckets_df: DataFrame, keys: Sequence[str], fractions: Iterable[float]
) -> DataFrame:
    """Add ``_open``, which is true for buckets that contain a quantile position and more than one distinct value."""
    first_index = F.col("_through") - F.col("_weight")
    last_index = F.col("_through") - 1
    contains_position = (
        (first_index <= F.ceil(position)) & (F.floor(position) <= last_index)
        for position in map(_quantile_position, fractions)
    )
    is_unresolved = reduce(or_, contains_position) & (F.col("_low") < F.col("_high"))
    return materialize(
        _with_cumulative_weights(buckets_df, keys, "_low").select(
            *buckets_df.columns, is_unresolved.alias("_open")
        )
    )


def _fits_one_task(buckets_df: DataFrame, keys: Sequence[str]) -> bool:
    unresolved_counts_df = (
        buckets_df.filter("_open").groupBy(*keys).agg(F.sum("_rows").alias("_rows"))
    )
    return unresolved_counts_df.filter(
        F.col("_rows") > get_max_task_rows(buckets_df.sparkSession)
    ).isEmpty()
