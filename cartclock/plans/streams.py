"""Queries that run a streaming job over all available input and return its output table.

Rerunning a query with the same ``folder`` processes only the input files added since the previous run.
"""

from pyspark.sql import DataFrame, SparkSession

from cartclock.plans.inputs import empty_if_no_training_data
from cartclock.sources.tables import read_table, stream_table
from cartclock.streaming import intake, monitors, scoring
from cartclock.workspace import generate_output_path


def stream_clean_feed(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Validate the incoming feed, quarantine invalid rows, and return the table of valid picks."""
    feed = stream_table(spark, data_dir, "pick_feed")
    return intake.clean_feed(
        feed, folder or generate_output_path(spark, "clean-feed")
    ).wait()


def stream_hourly_duration(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Maintain hourly aggregates: pick count, duration statistics and the number of unusually long picks.

    A late-arriving pick updates the hour in which it started.
    """
    picks = stream_table(spark, data_dir, "picks")
    return monitors.hourly_duration(
        picks, folder or generate_output_path(spark, "hourly-duration")
    ).wait()


def stream_article_counts(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Maintain a running pick count per article. ``collapsed_art_id`` is -1 while the article is rare."""
    picks = stream_table(spark, data_dir, "picks")
    return monitors.article_counts(
        picks, folder or generate_output_path(spark, "article-counts")
    ).wait()


def stream_order_progress(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Maintain running pick totals per order, even if its picks arrive weeks apart."""
    picks = stream_table(spark, data_dir, "picks")
    return monitors.order_progress(
        picks, folder or generate_output_path(spark, "order-progress")
    ).wait()


def stream_accuracy(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Maintain daily accuracy metrics per estimator to detect model drift."""
    estimates = stream_table(spark, data_dir, "time_estimates")
    return monitors.daily_accuracy(
        estimates, folder or generate_output_path(spark, "daily-accuracy")
    ).wait()


def stream_slow_pick_alerts(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Alert on incoming picks that took more than twice their article's mean duration in the pick log."""
    feed, history = _read_feed_and_history(spark, data_dir)
    return scoring.start_slow_pick_alerts(
        feed, history, folder or generate_output_path(spark, "slow-picks")
    ).wait()


@empty_if_no_training_data(
    "los_pick_id bigint, true_seconds double, predicted_seconds double"
)
def stream_predict_durations(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return actual and predicted durations for incoming picks, using a random forest trained on the pick log."""
    feed, history = _read_feed_and_history(spark, data_dir)
    return scoring.expected_durations(
        feed, history, folder or generate_output_path(spark, "expected-durations")
    ).wait()


@empty_if_no_training_data(
    "los_pick_id bigint, to_pick double, weight double, volume double, box_position_on_cart double, "
    "cluster int, score double, threshold double, outlier int"
)
def stream_flag_outliers(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Score every incoming row with the ``scaled_outliers`` model, trained on the pick log."""
    feed, history = _read_feed_and_history(spark, data_dir)
    return scoring.start_outlier_scoring(
        feed, history, folder or generate_output_path(spark, "outlier-stream")
    ).wait()


def _read_feed_and_history(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return stream_table(spark, data_dir, "pick_feed"), read_table(
        spark, data_dir, "picks"
    )
