"""Compare model families using the same features and the same date-based train/test split."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartclock.functions.accuracy import pooled_banded, squared_log_error
from cartclock.functions.numbers import percent
from cartclock.models import NothingToLearnError
from cartclock.models.challengers import DETECTORS, Family, Scorer, fit_input_scaler
from cartclock.models.encoding import get_fit_partition_count
from cartclock.operators.cleaning import filter_positive_duration
from cartclock.operators.features import PICK_FEATURES
from cartclock.operators.quantiles import compute_quantile
from cartclock.operators.scoring import compute_percentage_errors
from cartclock.operators.splitting import split_by_date
from cartclock.schema import DURATION, PREDICTED_SECONDS, TRUE_SECONDS
from cartclock.session import run_concurrently
from cartclock.sources.tables import create_small_df
from cartclock.workspace import materialize

COMPARISON_SCHEMA = "task string, model string, train_rows bigint, test_rows bigint, measure string, value double"

# Model name -> metric name -> value.
Results = dict[str, dict[str, float]]


def compare_families(
    picks: DataFrame,
    regressors: Mapping[str, Family],
    detectors: Mapping[str, Family] = DETECTORS,
    outlier_fraction: float = 0.05,
) -> DataFrame:
    """Evaluate each model on a date-based split of valid picks, returning one row per model and metric."""
    spark = picks.sparkSession
    raw_train, raw_test = (
        df.select(*PICK_FEATURES, DURATION)
        for df in split_by_date(filter_positive_duration(picks))
    )
    train_rows, test_rows = run_concurrently(spark, [raw_train.count, raw_test.count])
    if not train_rows:
        raise NothingToLearnError("No training pick has a positive duration")
    scale_features = fit_input_scaler(raw_train)
    train = materialize(
        scale_features(raw_train).repartition(get_fit_partition_count(train_rows))
    )
    test = materialize(scale_features(raw_test))

    tasks = {
        "regression": partial(_compare_regressors, regressors, train, test),
        "outlier_detection": partial(
            _compare_detectors, detectors, train, test, outlier_fraction
        ),
    }
    rows = [
        (task, model, train_rows, test_rows, metric, value)
        for task, results in zip(tasks, run_concurrently(spark, tasks.values()))
        for model, metrics in results.items()
        for metric, value in metrics.items()
    ]
    return create_small_df(spark, rows, COMPARISON_SCHEMA)


def _compare_regressors(
    families: Mapping[str, Family], train: DataFrame, test: DataFrame
) -> Results:
    true = F.col(TRUE_SECONDS)
    predicted = F.col(PREDICTED_SECONDS)
    msle = F.avg(squared_log_error(true, predicted)).alias("squared_log_error")
    accuracy = pooled_banded(true, predicted, 2.0).alias("accuracy_at_two_seconds")

    def fit_and_evaluate(family: Family) -> dict[str, float]:
        predictions = materialize(
            family(train)(test).select(F.col(DURATION).alias(TRUE_SECONDS), predicted)
        )
        return (
            compute_percentage_errors(predictions, [], msle, accuracy)
            .drop("pair_count")
            .first()
            .asDict()
        )

    tasks = (partial(fit_and_evaluate, family) for family in families.values())
    return dict(zip(families, run_concurrently(train.sparkSession, tasks)))


def _compare_detectors(
    families: Mapping[str, Family], train: DataFrame, test: DataFrame, fraction: float
) -> Results:
    """Evaluate outlier detectors, flagging test picks above the ``1 - fraction`` quantile of training scores.

    There are no ground-truth outlier labels, so the metrics are the percentage of picks flagged, the ratio of
    geometric mean durations (flagged to unflagged), and the Jaccard overlap with the first detector's flags.
    """

    def fit_detector(name: str) -> Scorer:
        scorer = families[name](train)
        is_outlier = F.col("score") > compute_quantile(
            materialize(scorer(train).select("score")), "score", 1 - fraction
        )
        return lambda df: scorer(df).withColumn(name, is_outlier).drop("score")

    names = list(families)
    for add_flag in run_concurrently(
        train.sparkSession, (partial(fit_detector, name) for name in names)
    ):
        test = add_flag(test)

    def build_metrics(name: str) -> Column:
        is_outlier = F.col(name)
        is_reference_outlier = F.col(names[0])
        log_seconds = F.log(DURATION)
        slowdown = F.exp(
            F.avg(F.when(is_outlier, log_seconds))
            - F.avg(F.when(~is_outlier, log_seconds))
        )
        return F.struct(
            percent(F.count_if(is_outlier), F.count("*")).alias("flagged_percent"),
            slowdown.alias("flagged_slowdown"),
            percent(
                F.count_if(is_outlier & is_reference_outlier),
                F.count_if(is_outlier | is_reference_outlier),
            ).alias("overlap_percent"),
        )

    _, *metric_rows = (
        materialize(test.select(DURATION, *names))
        .agg(F.count("*"), *map(build_metrics, names))
        .first()
    )
    return {name: row.asDict() for name, row in zip(names, metric_rows)}
