"""Per-column distribution drift between training and test data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartclock.operators.frames import VALUE_COLUMNS, stack_columns, get_value_column
from cartclock.operators.ranking import with_running_totals
from cartclock.workspace import stage


def compute_column_drift(
    df: DataFrame, is_training: Column, columns: Sequence[str]
) -> DataFrame:
    """Return column_name, train_rows, test_rows, distance and outside_rows, or no rows if either split is empty.

    For numeric columns, ``distance`` is the exact Kolmogorov-Smirnov statistic, and ``outside_rows`` counts test
    rows outside the training range. For text columns, they are the total variation distance and the number of test rows
    with an unseen value. Null counts as a distinct value that sorts before all numbers. Only distinct values are sorted.
    """
    train_rows, test_rows = df.agg(
        F.count_if(is_training), F.count_if(~is_training)
    ).first()
    flagged_df = df.filter(F.lit(train_rows > 0 and test_rows > 0)).withColumn(
        "_training", is_training
    )
    grouped = stack_columns(flagged_df, columns, keep=["_training"]).groupBy(
        "column_name", *VALUE_COLUMNS
    )
    counts_df = stage(
        grouped.agg(
            F.count_if("_training").alias("train"),
            F.count_if(~F.col("_training")).alias("test"),
        )
    )

    train_count = F.col("train")
    test_count = F.col("test")
    cumulative_train = F.col("train_so_far")
    cumulative_df = with_running_totals(
        counts_df,
        ["column_name"],
        VALUE_COLUMNS,
        {"train_so_far": train_count, "test_so_far": test_count},
    )
    is_text = F.col("column_name").isin(
        [name for name in columns if get_value_column(df, name) == "text_value"]
    )
    total_variation = (
        F.sum(F.abs(train_count / train_rows - test_count / test_rows)) / 2
    )
    ks_statistic = F.max(
        F.abs(cumulative_train / train_rows - F.col("test_so_far") / test_rows)
    )
    is_outside = (train_count == 0) & (is_text | cumulative_train.isin(0, train_rows))
    return cumulative_df.groupBy("column_name").agg(
        F.sum(train_count).alias("train_rows"),
        F.sum(test_count).alias("test_rows"),
        F.when(is_text, F.least(total_variation, F.lit(1.0)))
        .otherwise(ks_statistic)
        .alias("distance"),
        F.sum(F.when(is_outside, test_count).otherwise(0)).alias("outside_rows"),
    )
