"""Queries that train, evaluate and compare pick duration models."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartclock.functions.times import total_seconds
from cartclock.jobs import comparison, experiments, serving, study
from cartclock.models.challengers import TrainingBudget, get_regressor_families
from cartclock.models.forest import IMPORTANCE_SCHEMA, Forest
from cartclock.operators.cleaning import filter_by_year, filter_positive_duration
from cartclock.operators.splitting import STUDY_SPLIT, split_by_date
from cartclock.operators.summaries import pick_count
from cartclock.plans.inputs import (
    STUDY_YEAR,
    empty_if_no_training_data,
    read_valid_picks,
)
from cartclock.schema import DURATION, END, PREDICTED_SECONDS, TRUE_SECONDS
from cartclock.sources.tables import read_table
from cartclock.workspace import generate_output_path


@empty_if_no_training_data(
    "los_pick_id bigint, pick_date date, true_seconds double, predicted_seconds double"
)
def predict_durations(
    spark: SparkSession,
    data_dir: str,
    year: int = STUDY_YEAR,
    split: Sequence[float] = STUDY_SPLIT,
) -> DataFrame:
    """Predict pick durations on a year's test dates with a 300-tree random forest trained on earlier dates.

    The model is fit to log duration using ``feature_table``. Each row has the actual and predicted duration.
    """
    forest, test_df = _fit_study_forest(spark, data_dir, year, split)
    return study.predictions_beside_truth(forest, test_df)


@empty_if_no_training_data(IMPORTANCE_SCHEMA)
def forest_feature_importance(
    spark: SparkSession,
    data_dir: str,
    year: int = STUDY_YEAR,
    split: Sequence[float] = STUDY_SPLIT,
) -> DataFrame:
    """Return the normalized impurity-based feature importances of the ``predict_durations`` model."""
    forest, _ = _fit_study_forest(spark, data_dir, year, split)
    return forest.importances(spark)


def _fit_study_forest(
    spark: SparkSession, data_dir: str, year: int, split: Sequence[float]
) -> tuple[Forest, DataFrame]:
    features = study.staged_features(
        read_table(spark, data_dir, "picks"), year, columns=study.STUDY_COLUMNS
    )
    forest, _, test_df = study.fit_on_early_dates(
        features, settings=study.StudySettings(split=split)
    )
    return forest, test_df


@empty_if_no_training_data(
    "margin double, train_rows bigint, test_rows bigint, accuracy double, mape double, median_ape double, "
    "baseline_median_ape double"
)
def pick_time_study(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    year: int = STUDY_YEAR,
    split: Sequence[float] = STUDY_SPLIT,
    rounded: bool = False,
) -> DataFrame:
    """Run the end-to-end training and evaluation pipeline on the raw pick log.

    Returns one row per margin, with the forest's test metrics and the error of a constant baseline. The
    predictions and top features are published along with the metrics.
    """
    settings = study.StudySettings(rounded=rounded, split=split)
    return study.run_study(
        read_table(spark, data_dir, "picks"),
        year,
        folder or generate_output_path(spark, "study"),
        settings,
    )


@empty_if_no_training_data(
    "los_pick_id bigint, to_pick double, weight double, volume double, box_position_on_cart double, "
    "box_type string, predicted_seconds double"
)
def predict_open_picks(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Predict durations for picks with a null end timestamp.

    The model is saved and reloaded before inference, as with the separate train and predict commands.
    """
    folder = folder or generate_output_path(spark, "open-picks")
    pick_log = read_table(spark, data_dir, "picks")
    serving.train_and_save(pick_log, f"{folder}/model")
    return serving.predict_with_saved(
        pick_log.filter(F.isnull(END)), f"{folder}/model", f"{folder}/predictions"
    )


@empty_if_no_training_data(
    "tour_id bigint, pick_count bigint, true_seconds double, predicted_seconds double"
)
def forecast_tour_times(
    spark: SparkSession, data_dir: str, split: Sequence[float] = STUDY_SPLIT
) -> DataFrame:
    """Sum the actual and predicted pick durations for each tour in the test set.

    The model predicts a typical duration rather than the mean, so totals tend to be slightly underestimated.
    """
    train_df, test_df = split_by_date(
        filter_positive_duration(read_valid_picks(spark, data_dir)), split
    )
    predictions = serving.fit_pick_forest(train_df).predict(
        test_df.filter(F.isnotnull("tour_id"))
    )
    return predictions.groupBy("tour_id").agg(
        pick_count(),
        total_seconds(DURATION).alias(TRUE_SECONDS),
        F.sum(PREDICTED_SECONDS).alias(PREDICTED_SECONDS),
    )


@empty_if_no_training_data(experiments.LINEAR_SCHEMA)
def log_linear_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a five-coefficient linear regression to log duration and report its test error.

    Returns an empty DataFrame if the training data does not uniquely determine the coefficients.
    """
    return experiments.fit_log_linear(read_valid_picks(spark, data_dir))


@empty_if_no_training_data(experiments.TUNING_SCHEMA)
def tune_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a small grid search over tree depth and feature fraction, returning one row per candidate.

    The best model is selected on the validation set and is the only one evaluated on the test set.
    """
    return experiments.tune(read_valid_picks(spark, data_dir))


@empty_if_no_training_data(experiments.FEATURE_SET_SCHEMA)
def compare_feature_sets(
    spark: SparkSession, data_dir: str, year: int = STUDY_YEAR
) -> DataFrame:
    """Run a feature ablation by fitting the same forest with and without extra features.

    'extended' adds the sequence number from ``pick_sequence`` and the categories from ``top_id_categories``.
    """
    return experiments.compare_features(
        filter_by_year(read_valid_picks(spark, data_dir), year)
    )


def backtest_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest quarterly retraining, returning one row per calendar quarter with prior training data.

    ``test_error`` is the error of a forest trained just before the quarter. ``stale_error`` is the error of
    the first quarter's forest without retraining.
    """
    return experiments.backtest(read_valid_picks(spark, data_dir))


@empty_if_no_training_data(comparison.COMPARISON_SCHEMA)
def compare_model_families(
    spark: SparkSession,
    data_dir: str,
    year: int = STUDY_YEAR,
    boosting_rounds: int = TrainingBudget.boosting_rounds,
    network_iterations: int = TrainingBudget.network_iterations,
) -> DataFrame:
    """Benchmark six regressors and four anomaly detectors on a chronological split of one year.

    Returns one row per task, model and metric. See ``TrainingBudget`` for the training iteration limits.
    """
    budget = TrainingBudget(
        boosting_rounds=boosting_rounds, network_iterations=network_iterations
    )
    return comparison.compare_families(
        filter_by_year(read_valid_picks(spark, data_dir), year),
        get_regressor_families(budget),
    )
