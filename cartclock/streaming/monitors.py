"""Streaming aggregations of picks and estimates.

Rows can arrive weeks late and must still be counted, so there is no watermark and state is never
evicted. State is a few numbers per group, and is stored on disk where key cardinality grows with the data.
Partial aggregation in each task prevents hot keys from causing skew.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartclock.functions.accuracy import percentage_error, pooled_banded
from cartclock.functions.times import mean_seconds, total_seconds
from cartclock.operators.cleaning import valid_picks
from cartclock.operators.distributions import OUTBURST_SECONDS
from cartclock.operators.frequencies import RarityThresholds
from cartclock.operators.scoring import filter_complete_pairs
from cartclock.operators.summaries import pick_count
from cartclock.schema import DURATION, END, PREDICTED_SECONDS, START, TRUE_SECONDS
from cartclock.sources.stored import date_range_bucket, id_range_bucket
from cartclock.streaming.sinks import StreamJob, state_on_disk, start_upsert_sink


def hourly_duration(
    pick_log: DataFrame, folder: str, trigger_interval: str | None = None
) -> StreamJob:
    """Maintain the pick count, mean and max duration, and count of picks over ``OUTBURST_SECONDS`` per hour."""
    by_hour = valid_picks(pick_log).groupBy(
        F.window(START, "1 hour").start.alias("hour_start")
    )
    summary_df = by_hour.agg(
        pick_count(),
        mean_seconds(DURATION).alias("mean_seconds"),
        F.max(DURATION).alias("max_seconds"),
        F.count_if(F.col(DURATION) > OUTBURST_SECONDS).alias("outburst_count"),
    )
    return start_upsert_sink(
        summary_df,
        ["hour_start"],
        date_range_bucket("hour_start"),
        folder,
        trigger_interval,
    )


def article_counts(
    pick_log: DataFrame,
    folder: str,
    trigger_interval: str | None = None,
    rarity: RarityThresholds = RarityThresholds(),
) -> StreamJob:
    """Maintain each article's pick count, latest start time, and the collapsed id that models should use."""
    by_article = (
        valid_picks(pick_log)
        .dropna(subset=["los_order_id", "art_id"])
        .groupBy("art_id")
    )
    counts_df = by_article.agg(
        F.count("*").alias("art_amount"), F.max(START).alias("last_start")
    )
    mapping_df = counts_df.withColumn("collapsed_art_id", rarity.collapsed("art_id"))
    with state_on_disk(pick_log.sparkSession):
        return start_upsert_sink(
            mapping_df, ["art_id"], id_range_bucket("art_id"), folder, trigger_interval
        )


def order_progress(
    pick_log: DataFrame, folder: str, trigger_interval: str | None = None
) -> StreamJob:
    """Maintain each order's pick count, total quantity, total picking time, first start and last end."""
    by_order = (
        valid_picks(pick_log)
        .filter(F.isnotnull("los_order_id"))
        .groupBy("los_order_id")
    )
    progress_df = by_order.agg(
        F.count("*").alias("pick_amount_in_order"),
        F.sum("to_pick").alias("total_quantity"),
        total_seconds(DURATION).alias("total_seconds"),
        F.min(START).alias("first_start"),
        F.max(END).alias("last_end"),
    )
    with state_on_disk(pick_log.sparkSession):
        return start_upsert_sink(
            progress_df,
            ["los_order_id"],
            id_range_bucket("los_order_id"),
            folder,
            trigger_interval,
        )


def daily_accuracy(
    estimates: DataFrame,
    folder: str,
    trigger_interval: str | None = None,
    margin: float = 1.0,
) -> StreamJob:
    """Maintain each estimator's daily pooled banded accuracy and MAPE."""
    key_columns = ["estimator", "pick_date"]
    actual = F.col(TRUE_SECONDS)
    predicted = F.col(PREDICTED_SECONDS)
    by_estimator_day = (
        filter_complete_pairs(estimates)
        .dropna(subset=key_columns)
        .groupBy(*key_columns)
    )
    metrics_df = by_estimator_day.agg(
        F.count("*").alias("pair_count"),
        pooled_banded(actual, predicted, margin).alias("accuracy"),
        F.avg(percentage_error(actual, predicted)).alias("mape"),
    )
    return start_upsert_sink(
        metrics_df,
        key_columns,
        date_range_bucket("pick_date"),
        folder,
        trigger_interval,
    )
