"""Single-pass approximate quantiles, approximate distinct counts and heavy hitters."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartclock.operators.frames import merge_on_keys
from cartclock.sources.tables import create_small_df

# 2^14 registers give a standard error of 0.8% for at most 16 kB per sketch.
_HLL_PRECISION = 14


def approximate_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    fractions: Sequence[float],
    rank_error: float = 0.001,
) -> DataFrame:
    """Return the exact ``pick_count`` and an ``estimate`` within ``rank_error`` for each group and ``quantile``."""
    fractions = [float(fraction) for fraction in fractions]
    # Merging per-task sketches loses some accuracy, so request twice the accuracy needed.
    estimates = F.percentile_approx(value_column, fractions, math.ceil(2 / rank_error))
    aggregated_df = df.groupBy(*keys).agg(
        F.count(value_column).alias("pick_count"), estimates.alias("estimates")
    )
    quantile_estimates = F.inline(F.arrays_zip(F.lit(fractions), "estimates")).alias(
        "quantile", "estimate"
    )
    return aggregated_df.select(*keys, "pick_count", quantile_estimates).select(
        *keys, "quantile", "pick_count", "estimate"
    )


def approximate_distinct(
    df: DataFrame, key: str, columns: Mapping[str, str], total_label: str
) -> DataFrame:
    """Estimate distinct counts grouped by the string column ``key``, plus a grand total labelled ``total_label``.

    ``columns`` maps each output column to the input column it counts. The total is computed by merging the
    per-group HyperLogLog sketches, which avoids a second scan.
    """
    sketches_df = df.groupBy(key).agg(
        F.count("*").alias("pick_count"),
        *(
            F.hll_sketch_agg(column, _HLL_PRECISION).alias(name)
            for name, column in columns.items()
        ),
    )
    rollup_df = sketches_df.rollup(key).agg(
        (F.grouping(key) == 1).alias("_is_total"),
        F.sum("pick_count").alias("pick_count"),
        *(F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name) for name in columns),
    )
    labelled_df = rollup_df.withColumn(
        key, F.when(F.col("_is_total"), total_label).otherwise(F.col(key))
    )
    default_total_df = create_small_df(
        df.sparkSession, [(total_label,)], f"`{key}` string"
    )
    return merge_on_keys([key], default_total_df, labelled_df.drop("_is_total")).fillna(
        0
    )


def find_heavy_hitters(df: DataFrame, column: str, min_share: float) -> DataFrame:
    """Return the values that make up at least ``min_share`` of the non-null rows, with their count and the total.

    Counts are exact, as each task pre-aggregates its rows. At most 1/min_share values can qualify,
    so only that many rows, plus the total, reach the final comparison.
    """
    if not 0 < min_share <= 1:
        raise ValueError(
            f"The share must lie above 0 and at most at 1, not at {min_share}"
        )
    counts_df = (
        df.filter(F.isnotnull(column))
        .rollup(column)
        .agg(F.count("*").alias("pick_count"))
    )
    candidates_df = counts_df.orderBy(F.desc("pick_count")).limit(
        math.ceil(1 / min_share) + 1
    )
    with_total_df = candidates_df.withColumn(
        "total_count", F.max("pick_count").over(Window.partitionBy())
    )
    return with_total_df.filter(
        F.isnotnull(column) & (F.col("pick_count") >= min_share * F.col("total_count"))
    )
