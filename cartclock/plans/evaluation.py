"""Queries that evaluate external pick duration estimates, plus a simple baseline for comparison."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartclock.functions import accuracy
from cartclock.functions.accuracy import Measure
from cartclock.models.yardsticks import predict_by_medians
from cartclock.operators import scoring
from cartclock.operators.cleaning import filter_positive_duration
from cartclock.operators.scoring import STUDY_MARGINS
from cartclock.operators.splitting import split_by_date
from cartclock.plans.inputs import read_valid_picks
from cartclock.schema import DURATION, PREDICTED_SECONDS, TRUE_SECONDS
from cartclock.sources.tables import read_table
from cartclock.workspace import materialize


def score_report(
    spark: SparkSession,
    data_dir: str,
    measure: str | Measure = "pooled_banded",
    margins: Sequence[float] = STUDY_MARGINS,
) -> DataFrame:
    """Evaluate each planning rule's estimates against the actual durations.

    Returns one row per estimator and margin, with the chosen accuracy metric and the mean and median percentage
    error. ``skipped_count`` counts the rows with no percentage error because their actual duration isn't positive.
    """
    return scoring.score(
        read_table(spark, data_dir, "time_estimates"), ["estimator"], measure, margins
    )


def banded_accuracy_macro(
    spark: SparkSession, data_dir: str, margins: Sequence[float] = (1, 1.5, 2)
) -> DataFrame:
    """Compute each estimator's accuracy, macro-averaged over duration bands.

    ``accuracy`` is the unweighted mean of the per-band hit rates, so long picks carry as much weight as the far
    more frequent short ones. It is null if any band is empty.
    """
    return scoring.compute_band_hit_rates(
        read_table(spark, data_dir, "time_estimates"), ["estimator"], margins
    )


def relative_accuracy(
    spark: SparkSession, data_dir: str, margins: Sequence[float] = (0.1, 1)
) -> DataFrame:
    """Compute hit rates, where a hit has an error of at most ``margin`` times the actual duration."""
    estimates_df = read_table(spark, data_dir, "time_estimates")
    return scoring.compute_hit_rates(
        estimates_df, ["estimator"], accuracy.relative_tally, margins
    )


def absolute_accuracy(
    spark: SparkSession, data_dir: str, margins: Sequence[float] = (0.1, *STUDY_MARGINS)
) -> DataFrame:
    """Compute hit rates, where a hit has an absolute error of less than ``margin`` seconds."""
    estimates_df = read_table(spark, data_dir, "time_estimates")
    return scoring.compute_hit_rates(
        estimates_df, ["estimator"], accuracy.absolute_tally, margins
    )


def errors_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each estimator's percentage errors by box type and actual duration band."""
    actual = F.col(TRUE_SECONDS)
    estimates_df = read_table(spark, data_dir, "time_estimates").filter(
        (actual > 0) & F.isnotnull("box_type")
    )
    banded_df = estimates_df.withColumn("band", accuracy.duration_band(actual))
    return scoring.compute_percentage_errors(
        banded_df, ["estimator", "box_type", "band"]
    )


def median_baseline_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate a median baseline, fitted on the earlier training dates, on the later test dates.

    The baseline predicts the median duration per quantity and box type, and falls back to the overall median.
    """
    train_df, test_df = split_by_date(
        filter_positive_duration(read_valid_picks(spark, data_dir))
    )
    predictions_df = predict_by_medians(train_df, test_df, ["to_pick", "box_type"])
    scores = scoring.score(
        materialize(
            predictions_df.select(
                F.col(DURATION).alias(TRUE_SECONDS), PREDICTED_SECONDS
            )
        )
    )
    return scores.select(
        "margin",
        F.col("pair_count").alias("test_rows"),
        "accuracy",
        "mape",
        "median_ape",
    )
