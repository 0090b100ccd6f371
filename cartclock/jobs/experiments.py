"""Experiments that evaluate alternative hyperparameters, features and models for predicting pick time.

Errors are reported as the mean squared error of the log duration. Each experiment raises
``NothingToLearnError`` if the training split contains no usable picks.
"""

import math
from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from functools import partial
from itertools import chain, product
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartclock.functions.accuracy import squared_log_error
from cartclock.functions.times import day_of
from cartclock.models.encoding import Encoder
from cartclock.models.forest import LIGHT_FOREST, Forest, ForestSettings, TrainingSet
from cartclock.models.yardsticks import LinearModel
from cartclock.operators.cleaning import filter_positive_duration
from cartclock.operators.features import (
    PICK_FEATURES,
    SERIAL_NUMBER,
    STUDY_FEATURES,
    build_features_from_counts,
    with_serial_number,
)
from cartclock.operators.frequencies import (
    get_top_ids,
    with_frequencies,
    with_top_categories,
)
from cartclock.operators.splitting import STUDY_SPLIT, Calendar, split_by_date
from cartclock.schema import (
    DURATION,
    END,
    ID_COLUMNS,
    MEASURES,
    PREDICTED_SECONDS,
    START,
)
from cartclock.session import run_concurrently
from cartclock.sources.tables import create_small_df
from cartclock.workspace import stage

TUNING_SCHEMA = (
    "max_depth int, feature_share double, train_rows bigint, validation_rows bigint, "
    "baseline_error double, validation_error double, chosen boolean, test_error double"
)
FEATURE_SET_SCHEMA = "feature_set string, train_rows bigint, test_rows bigint, baseline_error double, test_error double"
BACKTEST_SCHEMA = (
    "quarter_start date, train_rows bigint, test_rows bigint, baseline_error double, test_error double, "
    "stale_error double"
)
LINEAR_SCHEMA = "term string, coefficient double, train_rows bigint, test_rows bigint, test_error double"


class HoldoutErrors(NamedTuple):
    """The holdout row count and the holdout errors of the training-mean baseline and the forest."""

    rows: int
    baseline: float | None
    forest: float | None


def tune(
    picks: DataFrame,
    depths: Sequence[int] = (5, 10),
    feature_shares: Sequence[float] = (0.5, 1.0),
    settings: ForestSettings = LIGHT_FOREST,
) -> DataFrame:
    """Grid search over max depth and feature share, selecting on the validation set and testing only the best model.

    The validation dates follow the training dates, up to 70% of all dates. Ties go to the smaller forest.
    """
    picks = filter_positive_duration(picks)
    calendar = Calendar.of(picks)
    is_training = calendar.is_early(STUDY_SPLIT)
    is_train_or_validation = calendar.is_early(STUDY_SPLIT[:1])
    train = picks.filter(is_training)
    validation = picks.filter(is_train_or_validation & ~is_training)
    training_set = TrainingSet.prepare(train, Encoder.fit(train, PICK_FEATURES))

    fit_tasks = (
        partial(
            Forest.grow_each_depth,
            training_set,
            replace(settings, feature_share=share),
            depths,
        )
        for share in feature_shares
    )
    forests = dict(
        zip(
            product(feature_shares, depths),
            chain.from_iterable(run_concurrently(picks.sparkSession, fit_tasks)),
        )
    )

    def evaluate_params(depth: int, share: float) -> tuple[Forest, HoldoutErrors]:
        forest = forests[share, depth]
        return forest, _compute_holdout_errors(forest, training_set, validation)

    param_grid = sorted(product(depths, feature_shares))
    trials = dict(
        zip(
            param_grid,
            run_concurrently(
                picks.sparkSession,
                (partial(evaluate_params, *params) for params in param_grid),
            ),
        )
    )
    validated_params = [params for params, (_, errors) in trials.items() if errors.rows]
    best_params = min(
        validated_params, key=lambda params: trials[params][1].forest, default=None
    )

    rows = []
    for params, (forest, errors) in trials.items():
        test_error = (
            _compute_holdout_errors(
                forest, training_set, picks.filter(~is_train_or_validation)
            ).forest
            if params == best_params
            else None
        )
        rows.append(
            (*params, training_set.rows, *errors, params == best_params, test_error)
        )
    return create_small_df(picks.sparkSession, rows, TUNING_SCHEMA)


def compare_features(
    picks: DataFrame, settings: ForestSettings = LIGHT_FOREST
) -> DataFrame:
    """Compare the base feature set with one that adds the serial number and top article and tour categories."""
    frequency_df = stage(
        with_frequencies(
            picks.select("los_pick_id", *ID_COLUMNS, *PICK_FEATURES, START, DURATION)
        )
    )
    top_ids = get_top_ids(frequency_df, ["art_id", "tour_id"])
    extended_df = build_features_from_counts(
        with_top_categories(with_serial_number(frequency_df), top_ids)
    )
    # Only the date is needed once serial numbers are assigned, and truncated timestamps take far less storage.
    features = stage(
        extended_df.drop("los_pick_id").withColumn(
            START, day_of(START).cast("timestamp_ntz")
        )
    )
    train, test = split_by_date(features)

    def evaluate_feature_set(
        name: str, feature_cols: Sequence[str], categorical_cols: Sequence[str] = ()
    ) -> tuple:
        training_set = TrainingSet.prepare(
            train, Encoder.fit(features, feature_cols, categorical_cols)
        )
        return (
            name,
            training_set.rows,
            *_compute_holdout_errors(
                Forest.grow(training_set, settings), training_set, test
            ),
        )

    tasks = [
        partial(evaluate_feature_set, "base", STUDY_FEATURES),
        partial(
            evaluate_feature_set,
            "extended",
            (*STUDY_FEATURES, SERIAL_NUMBER),
            [f"top_{column}" for column in top_ids],
        ),
    ]
    return create_small_df(
        picks.sparkSession,
        run_concurrently(picks.sparkSession, tasks),
        FEATURE_SET_SCHEMA,
    )


def backtest(picks: DataFrame, settings: ForestSettings = LIGHT_FOREST) -> DataFrame:
    """Run an expanding-window backtest by calendar quarter.

    Each quarter is evaluated with a forest trained on all picks that ended before it, and with the first
    quarter's forest to measure model staleness.
    """
    spark = picks.sparkSession
    quarter = F.trunc(day_of(START), "quarter").alias("quarter")
    staged_df = stage(
        filter_positive_duration(picks).select(*PICK_FEATURES, DURATION, END, quarter),
        "quarter",
    )
    min_end_date = staged_df.agg(F.min(day_of(END))).first()[0]
    quarters = sorted(
        start
        for (start,) in staged_df.select("quarter").distinct().collect()
        if start > min_end_date
    )

    def fit_for_quarter(start: date) -> tuple[Forest, TrainingSet]:
        train = staged_df.filter((F.col("quarter") < start) & (day_of(END) < start))
        training_set = TrainingSet.prepare(train, Encoder.fit(train, PICK_FEATURES))
        return Forest.grow(training_set, settings), training_set

    models_by_quarter = dict(
        zip(
            quarters,
            run_concurrently(
                spark, (partial(fit_for_quarter, start) for start in quarters)
            ),
        )
    )

    def evaluate_quarter(start: date) -> tuple:
        (forest, training_set), test = models_by_quarter[start], staged_df.filter(
            F.col("quarter") == start
        )
        retrained_errors = _compute_holdout_errors(forest, training_set, test)
        stale_errors = (
            retrained_errors
            if start == quarters[0]
            else _compute_holdout_errors(*models_by_quarter[quarters[0]], test)
        )
        return start, training_set.rows, *retrained_errors, stale_errors.forest

    return create_small_df(
        spark,
        run_concurrently(
            spark, (partial(evaluate_quarter, start) for start in quarters)
        ),
        BACKTEST_SCHEMA,
    )


def _compute_holdout_errors(
    forest: Forest, training_set: TrainingSet, holdout_df: DataFrame
) -> HoldoutErrors:
    predictions = (
        F.lit(math.exp(training_set.mean_log_seconds)),
        F.col(PREDICTED_SECONDS),
    )
    errors = (
        F.avg(squared_log_error(F.col(DURATION), prediction))
        for prediction in predictions
    )
    return HoldoutErrors(
        *forest.predict(filter_positive_duration(holdout_df))
        .agg(F.count("*"), *errors)
        .first()
    )


def fit_log_linear(picks: DataFrame) -> DataFrame:
    """Regress log duration on cart position and ln(1 + x) of quantity, weight and volume.

    Picks with a null or negative feature value are excluded. Returns one row per term.
    """
    valid_df = (
        filter_positive_duration(picks)
        .dropna(subset=list(MEASURES))
        .filter(F.least(*MEASURES) >= 0)
    )
    log_features = {name: F.log1p(name) for name in ("to_pick", "weight", "volume")}
    train, test = split_by_date(
        valid_df.withColumns({**log_features, "log_seconds": F.log(DURATION)})
    )
    model = LinearModel.fit(train, MEASURES, "log_seconds")
    test_metrics = test.agg(
        F.count("*"), F.avg((F.col("log_seconds") - model.prediction()) ** 2)
    ).first()
    terms = {"intercept": model.intercept, **model.coefficients}
    return create_small_df(
        picks.sparkSession,
        [(*term, model.rows, *test_metrics) for term in terms.items()],
        LINEAR_SCHEMA,
    )
