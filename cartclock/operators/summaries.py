"""Grouped pick duration statistics, used to analyse which factors make a pick slow."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from cartclock.functions.times import day_of, mean_seconds
from cartclock.operators.frames import (
    VALUE_COLUMNS,
    has_value,
    stack_columns,
    get_value_column,
)
from cartclock.operators.quantiles import exact_quantiles, aggregate_with_quantiles
from cartclock.operators.ranking import top_n_per_group
from cartclock.schema import DURATION, START, extended
from cartclock.sources.tables import create_small_df
from cartclock.workspace import stage

MEDIAN_QUANTILE = {"median_seconds": 0.5}


def pick_count() -> Column:
    """Return a row count aggregate aliased as ``pick_count``."""
    return F.count("*").alias("pick_count")


def mean_duration(picks: DataFrame, key: str) -> DataFrame:
    """Return pick_count and mean_seconds for each non-null key."""
    non_null_df = picks.filter(F.isnotnull(key))
    return non_null_df.groupBy(key).agg(
        pick_count(), mean_seconds(DURATION).alias("mean_seconds")
    )


def median_duration(picks: DataFrame, key: str) -> DataFrame:
    """Return pick_count and the exact median_seconds for each non-null key."""
    return exact_quantiles(
        picks.filter(F.isnotnull(key)),
        [key],
        DURATION,
        MEDIAN_QUANTILE,
        count_as="pick_count",
    )


def mean_and_median_duration(
    picks: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return ``aggregates``, pick_count, mean_seconds and the exact median_seconds for each group."""
    mean = mean_seconds(DURATION).alias("mean_seconds")
    return aggregate_with_quantiles(
        picks, keys, DURATION, MEDIAN_QUANTILE, *aggregates, pick_count(), mean
    )


def describe_duration_stats(picks: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return the count, mean, sample standard deviation, min, max and exact quartiles of the duration."""
    quantiles = {
        "min_seconds": 0,
        "q1_seconds": 0.25,
        **MEDIAN_QUANTILE,
        "q3_seconds": 0.75,
        "max_seconds": 1,
    }
    mean = mean_seconds(DURATION).alias("mean_seconds")
    stddev = F.stddev_samp(DURATION).alias("std_seconds")
    return aggregate_with_quantiles(
        picks, keys, DURATION, quantiles, pick_count(), mean, stddev
    )


def duration_at_extremes(
    picks: DataFrame, columns: Sequence[str], count: int = 10
) -> DataFrame:
    """Return the mean and median duration for the ``count`` lowest and highest values of each column.

    The result is in long format, and ``place`` ranks each column's selected values in ascending order. The
    values are selected first, so that medians are only computed for those few groups.
    """
    picks = stage(picks.select(*columns, DURATION))
    values_df = stack_columns(picks, columns).filter(has_value()).distinct()
    lowest_df = top_n_per_group(values_df, ["column_name"], VALUE_COLUMNS, count)
    highest_df = top_n_per_group(
        values_df, ["column_name"], [F.desc(name) for name in VALUE_COLUMNS], count
    )
    extreme_rows = set(lowest_df.union(highest_df).drop("place").collect())

    # Map each selected value to an integer group id, which is a much cheaper grouping key than the value.
    lookup_rows, group_id_exprs = [], []
    for column in columns:
        rows = sorted(row for row in extreme_rows if row.column_name == column)
        rank = F.array_position(
            F.lit([row[get_value_column(picks, column)] for row in rows]), F.col(column)
        )
        group_id_exprs.append(F.when(rank > 0, rank.cast("int") + len(lookup_rows)))
        lookup_rows += [
            (*row, rank, len(lookup_rows) + rank)
            for rank, row in enumerate(rows, start=1)
        ]
    long_df = picks.select(
        F.explode(F.array(*group_id_exprs)).alias("_group"), DURATION
    ).filter(F.isnotnull("_group"))
    schema = extended(values_df.schema, place=IntegerType(), _group=IntegerType())
    lookup_df = create_small_df(picks.sparkSession, lookup_rows, schema)
    return lookup_df.join(mean_and_median_duration(long_df, ["_group"]), "_group").drop(
        "_group"
    )


def get_slowest_days(picks: DataFrame, count: int) -> DataFrame:
    """Return the ``count`` start dates with the highest mean pick duration. Ties go to the earlier date."""
    daily_df = mean_duration(picks.withColumn("pick_date", day_of(START)), "pick_date")
    return daily_df.orderBy(F.desc("mean_seconds"), "pick_date").limit(count)


def compute_trimming_effect(
    picks: DataFrame, key: str, factor: float = 2.0
) -> DataFrame:
    """Return each group's outlier count and its mean duration before and after removing the outliers.

    An outlier is a pick that takes longer than ``factor`` times the overall mean.
    """
    cutoff = F.lit(picks.agg(factor * mean_seconds(DURATION)).first()[0]).cast("double")
    duration = F.col(DURATION)
    return picks.groupBy(key).agg(
        cutoff.alias("cutoff_seconds"),
        pick_count(),
        F.count_if(duration > cutoff).alias("removed_count"),
        mean_seconds(duration).alias("mean_before"),
        mean_seconds(F.when(duration <= cutoff, duration)).alias("mean_after"),
    )
