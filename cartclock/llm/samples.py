"""Bounded, deterministic sampling for model training."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def lot(seed: int, *columns: Column | str) -> Column:
    """Hash the seed and column values to a deterministic, uniformly distributed sampling key in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) / float(1 << 53)


def bounded_sample(df: DataFrame, size: int, sample_key: Column) -> DataFrame:
    """Return up to ``size`` rows with the lowest ``sample_key``, sorted by that key.

    Rows are pre-filtered on the key, so the number collected in a single task doesn't grow with the input.
    """
    oversample_fraction = (1.1 * size + 100) / max(1, df.count())
    return df.filter(sample_key < oversample_fraction).orderBy(sample_key).limit(size)


def trim_to_budget(
    sample: DataFrame, cost: Column, budget: int, tie_break: Column
) -> DataFrame:
    """Drop the highest-cost rows from a bounded sample until the total cost is within ``budget``."""
    cumulative_window = Window.orderBy(cost, tie_break).rowsBetween(
        Window.unboundedPreceding, 0
    )
    return (
        sample.withColumn("_spent", F.sum(cost).over(cumulative_window))
        .filter(F.col("_spent") <= budget)
        .drop("_spent")
    )
