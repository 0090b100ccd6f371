"""Evaluate models on held-out dates and check the surrounding logic against independently computed results."""

import logging
from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import functions as F

from cartclock.jobs import experiments, serving
from cartclock.models.challengers import (
    TrainingBudget,
    fit_input_scaler,
    get_regressor_families,
)
from cartclock.models.encoding import Encoder
from cartclock.models.forest import Forest, ForestSettings
from cartclock.operators.cleaning import valid_picks
from cartclock.operators.features import PICK_FEATURES
from cartclock.operators.splitting import HALF_SPLIT
from cartclock.plans import forecasts, streams
from cartclock.plans.inputs import read_valid_picks
from cartclock.plans.inputs_sql import (
    FEATURES,
    IS_TRAINING,
    PERCENTAGE_ERROR,
    POOLED_ACCURACY,
    POSITIVE,
)
from cartclock.schema import DURATION, END, MEASURES, PREDICTED_SECONDS
from cartclock.sources.tables import read_table
from tests.comparing import assert_matches_sql, connect_duckdb
from tests.samples import MONDAY, create_df, make_pick, values, write_tables

SMALL_FOREST_SETTINGS = ForestSettings(trees=3)


@pytest.fixture(params=["medium_data", "learnable_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def _load_train_test_split(
    data_dir, source_ctes=f"{POSITIVE}, features AS (FROM valid)"
):
    rows = (
        connect_duckdb(data_dir)
        .sql(f"WITH {source_ctes} SELECT *, {IS_TRAINING} AS training FROM features")
        .df()
    )
    return rows[rows.training], rows[~rows.training]


def _compute_log_durations(rows):
    return np.log(rows[rows[DURATION] > 0][DURATION])


def test_predictions_are_independent_of_test_labels_and_file_layout(spark, tmp_path):
    rows = [
        make_pick(
            2 + n % 7 + n % 3,
            MONDAY + timedelta(n % 10),
            los_pick_id=n,
            to_pick=n % 7.0,
        )
        for n in range(300)
    ]
    altered_rows = [
        {**row, END: row[END] + timedelta(minutes=row["los_pick_id"] % 10 >= 4)}
        for row in reversed(rows)
    ]
    original_df = forecasts.predict_durations(
        spark, write_tables(tmp_path / "first", picks=rows)
    )
    altered_df = forecasts.predict_durations(
        spark, write_tables(tmp_path / "second", files=4, picks=altered_rows)
    )
    expected = dict(values(original_df, "los_pick_id", PREDICTED_SECONDS))
    assert expected.keys() == {n for n in range(300) if n % 10 >= 4}
    assert dict(values(altered_df, "los_pick_id", PREDICTED_SECONDS)) == expected


def test_only_non_constant_feature_has_importance(spark, tmp_path):
    rows = [
        make_pick(1 + n % 2, MONDAY + timedelta(n // 2), to_pick=n % 2.0)
        for n in range(10)
    ]
    importance_df = forecasts.forest_feature_importance(
        spark, write_tables(tmp_path, picks=rows)
    )
    assert values(importance_df)[:2] == [("to_pick", 1.0, 1), ("art_amount", 0.0, 2)]


def test_each_fit_uses_all_rows_and_same_params_at_any_input_size(spark, monkeypatch):
    fit_calls = []
    original_fit = RandomForestRegressor.fit

    def recording_fit(regressor, train_df):
        counts = train_df.agg(F.count("*"), F.count_distinct("label")).first()
        fit_calls.append(
            (
                *counts,
                {
                    param.name: value
                    for param, value in regressor.extractParamMap().items()
                },
            )
        )
        return original_fit(regressor, train_df)

    monkeypatch.setattr(RandomForestRegressor, "fit", recording_fit)
    capped_id = F.least("id", F.lit(29_999))
    picks = spark.range(45_000).select(
        capped_id.cast("double").alias("weight"), (capped_id + 1.0).alias(DURATION)
    )
    for df in (picks, picks.limit(3)):
        assert (
            Forest.fit(
                df,
                Encoder(["weight"], {}),
                ForestSettings(trees=5, max_depth=2, groves=2),
            ).trees
            == 5
        )
    assert [call[:2] for call in fit_calls] == [(45_000, 30_000)] * 2 + [(3, 3)] * 2
    assert all(
        call[2] in [large_call[2] for large_call in fit_calls[:2]]
        and call[2]["bootstrap"]
        for call in fit_calls
    )


def test_tree_with_empty_bootstrap_sample_predicts_mean(spark):
    forest = serving.fit_pick_forest(
        valid_picks(create_df(spark, [make_pick(1_000), make_pick(4_000)])),
        ForestSettings(trees=200),
    )
    assert values(
        forest.predict(create_df(spark, [make_pick()])), PREDICTED_SECONDS
    ) == [pytest.approx(2_000, rel=0.15)]


def test_train_test_split_is_configurable(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, picks=[make_pick(start=MONDAY + timedelta(day)) for day in range(20)]
    )
    assert forecasts.predict_durations(spark, data_dir, split=HALF_SPLIT).count() == 15


def test_backtest_trains_on_picks_completed_before_each_quarter(spark):
    quarter_boundary_pick = make_pick(2, datetime(2020, 3, 31, 23, 59, 58))
    rows = [
        make_pick(2),
        quarter_boundary_pick,
        *[make_pick(8, datetime(2020, 5, 1))] * 98,
        make_pick(8, datetime(2020, 11, 1)),
        make_pick(0),
    ]
    q2_result, q4_result = values(
        experiments.backtest(valid_picks(create_df(spark, rows)), SMALL_FOREST_SETTINGS)
    )
    stale_error = pytest.approx(np.log(4) ** 2)
    assert q2_result == (date(2020, 4, 1), 1, 98, stale_error, stale_error, stale_error)
    baseline_error = pytest.approx((np.log(4) / 50) ** 2)
    assert q4_result == (
        date(2020, 10, 1),
        100,
        1,
        baseline_error,
        pytest.approx(0, abs=0.01),
        stale_error,
    )


def test_training_budget_is_applied_and_non_convergence_is_logged(
    spark, small_data, caplog
):
    picks = read_valid_picks(spark, small_data).where(f"{DURATION} > 0")
    train = fit_input_scaler(picks)(picks)

    def compute_training_error(family, **budget):
        predictions = get_regressor_families(TrainingBudget(**budget))[family](train)(
            train
        )
        return predictions.agg(
            F.avg(F.log(F.col(DURATION) / F.col(PREDICTED_SECONDS)) ** 2)
        ).first()[0]

    assert compute_training_error(
        "boosted_trees", boosting_rounds=4
    ) < compute_training_error("boosted_trees", boosting_rounds=1)
    assert compute_training_error(
        "neural_network", network_iterations=15
    ) < compute_training_error("neural_network", network_iterations=2)
    assert "still improving after 2 iterations" in caplog.text


def test_forest_trained_on_single_pick_predicts_its_duration(spark):
    forest = serving.fit_pick_forest(
        valid_picks(create_df(spark, [make_pick(7.1), make_pick(0)])),
        SMALL_FOREST_SETTINGS,
    )
    assert values(
        forest.predict(create_df(spark, [make_pick(to_pick=None, box_type="new")])),
        PREDICTED_SECONDS,
    ) == [7.1]


def test_forest_save_and_load_preserves_predictions(spark, small_data, tmp_path):
    picks = read_valid_picks(spark, small_data)
    forest = serving.fit_pick_forest(picks, SMALL_FOREST_SETTINGS)
    forest.save(spark, str(tmp_path))
    assert (
        Forest.load(spark, str(tmp_path)).predict(picks).collect()
        == forest.predict(picks).collect()
    )


def test_open_picks_get_plausible_predictions(spark, data_dir):
    predictions = forecasts.predict_open_picks(spark, data_dir)
    open_picks_sql = (
        f"SELECT los_pick_id, {', '.join(PICK_FEATURES)} FROM picks WHERE {END} IS NULL"
    )
    assert_matches_sql(predictions.drop(PREDICTED_SECONDS), open_picks_sql, data_dir)
    result = predictions.toPandas()
    completed_picks = pd.concat(_load_train_test_split(data_dir))
    assert abs(
        np.log(result.predicted_seconds).mean()
        - _compute_log_durations(completed_picks).mean()
    ) < np.log(1.5)
    assert (
        result.query("to_pick >= 3").predicted_seconds.mean()
        > result.query("to_pick == 1").predicted_seconds.mean()
    )


def test_study_scores_saved_predictions_and_recovers_from_interrupted_run(
    spark, data_dir, tmp_path
):
    (tmp_path / "version=0000000001-full" / "predictions").mkdir(parents=True)
    scores = forecasts.pick_time_study(spark, data_dir, str(tmp_path))
    (committed_dir,) = (marker.parent for marker in tmp_path.glob("*/_COMPLETE"))

    train, test = _load_train_test_split(data_dir, FEATURES)
    median_duration = train[train[DURATION] > 0][DURATION].median()
    expected_sql = f"""
        SELECT margin, {len(train)}::BIGINT AS train_rows, {len(test)}::BIGINT AS test_rows,
               {POOLED_ACCURACY} AS accuracy, avg({PERCENTAGE_ERROR}) AS mape, median({PERCENTAGE_ERROR}) AS median_ape,
               median(100 * abs(t - {median_duration}) / t) FILTER (t > 0) AS baseline_median_ape
        FROM (SELECT true_seconds AS t, predicted_seconds AS p, unnest([1, 1.5, 2, 3, 5]::DOUBLE[]) AS margin
              FROM '{committed_dir}/predictions/*.parquet')
        GROUP BY margin"""
    assert_matches_sql(scores, expected_sql, data_dir)
    assert scores.first().median_ape <= 0.9 * scores.first().baseline_median_ape
    assert sorted(
        values(spark.read.parquet(str(committed_dir / "top_features")), "place")
    ) == list(range(1, 11))


def test_tour_forecasts_beat_constant_pick_time_baseline(spark, data_dir):
    train, test = _load_train_test_split(data_dir)
    tours = (
        forecasts.forecast_tour_times(spark, data_dir)
        .toPandas()
        .set_index("tour_id")
        .sort_index()
    )
    totals = test.groupby("tour_id")[DURATION].agg(["size", "sum"])
    np.testing.assert_allclose(tours[["pick_count", "true_seconds"]], totals)

    def compute_median_relative_error(forecast):
        return (abs(tours.true_seconds - forecast) / tours.true_seconds).median()

    assert compute_median_relative_error(
        tours.predicted_seconds
    ) <= 0.9 * compute_median_relative_error(
        tours.pick_count * np.exp(_compute_log_durations(train).mean())
    )


@pytest.mark.parametrize("data", ["small_data", "awkward_data"])
def test_linear_model_matches_least_squares_fit(spark, request, data):
    data_dir = request.getfixturevalue(data)
    non_negative_filter = " AND ".join(f"{name} >= 0" for name in MEASURES)
    train, test = _load_train_test_split(
        data_dir, f"{POSITIVE}, features AS (FROM valid WHERE {non_negative_filter})"
    )

    def build_design_matrix(rows):
        return np.column_stack(
            [
                np.ones(len(rows)),
                np.log1p(rows[list(MEASURES[:3])]),
                rows.box_position_on_cart,
            ]
        )

    coefficients = np.linalg.lstsq(
        build_design_matrix(train), _compute_log_durations(train)
    )[0]
    test_error = (
        (build_design_matrix(test) @ coefficients - _compute_log_durations(test)) ** 2
    ).mean()
    assert values(forecasts.log_linear_model(spark, data_dir)) == [
        (
            term,
            pytest.approx(value, 1e-8),
            len(train),
            len(test),
            pytest.approx(test_error, 1e-8),
        )
        for term, value in zip(["intercept", *MEASURES], coefficients)
    ]


@pytest.mark.parametrize(
    "volume", [lambda n: 0.1, lambda n: n % 5 / 7], ids=["constant", "same as weight"]
)
def test_rank_deficient_linear_model_returns_no_rows(spark, tmp_path, volume):
    measures = [
        dict(zip(MEASURES, (n % 3.0, n % 5 / 7, volume(n), n % 7.0)))
        for n in range(200)
    ]
    rows = [
        make_pick(1 + n % 11, MONDAY + timedelta(n % 13), **columns)
        for n, columns in enumerate(measures)
    ]
    assert forecasts.log_linear_model(
        spark, write_tables(tmp_path, picks=rows)
    ).isEmpty()


def test_tuning_selects_on_validation_dates_and_tests_only_best_model(spark, data_dir):
    trials = forecasts.tune_forest(spark, data_dir).toPandas()
    train, holdout = _load_train_test_split(data_dir)
    dates = sorted(set(pd.concat([train, holdout]).pick_start_date.dt.date))
    validation = holdout[holdout.pick_start_date.dt.date < dates[int(len(dates) * 0.7)]]
    assert list(zip(trials.max_depth, trials.feature_share)) == [
        (5, 0.5),
        (5, 1),
        (10, 0.5),
        (10, 1),
    ]
    assert set(zip(trials.train_rows, trials.validation_rows)) == {
        (len(train), len(validation))
    }
    np.testing.assert_allclose(
        trials.baseline_error,
        (
            (_compute_log_durations(validation) - _compute_log_durations(train).mean())
            ** 2
        ).mean(),
    )
    assert trials.validation_error.nunique() == 4
    assert list(trials.chosen) == list(trials.index == trials.validation_error.idxmin())
    assert list(trials.chosen) == list(trials.test_error.notna())
    assert trials.validation_error.min() <= 0.8 * trials.baseline_error[0]


def test_both_feature_sets_beat_mean_baseline(spark, data_dir):
    train, test = map(
        _compute_log_durations, _load_train_test_split(data_dir, FEATURES)
    )
    results = forecasts.compare_feature_sets(spark, data_dir).collect()
    assert [row.feature_set for row in results] == ["base", "extended"]
    for _, train_rows, test_rows, baseline_error, test_error in results:
        assert (train_rows, test_rows) == (len(train), len(test))
        assert baseline_error == pytest.approx(((test - train.mean()) ** 2).mean())
        assert test_error <= 0.8 * baseline_error


def test_every_model_family_beats_baseline(spark, medium_data):
    results = forecasts.compare_model_families(spark, medium_data).toPandas()
    metrics = results.pivot(index="model", columns="measure", values="value")
    errors = metrics.squared_log_error.dropna()
    assert (
        len(errors) == 6
        and (errors.drop("geometric_mean") <= 0.8 * errors["geometric_mean"]).all()
    )
    detectors = metrics.dropna(subset="flagged_percent")
    assert len(detectors) == 4 and detectors.flagged_percent.between(2, 10).all()
    assert (detectors.flagged_slowdown > 1).all()


def test_every_model_family_handles_edge_case_rows(spark, learnable_data):
    results = forecasts.compare_model_families(spark, learnable_data).toPandas()
    errors = results.query("measure == 'squared_log_error'").set_index("model").value
    assert results.model.nunique() == 10 and np.isfinite(results.value).all()
    assert errors.idxmax() == "geometric_mean"


@pytest.mark.parametrize(
    "query",
    [
        forecasts.predict_durations,
        forecasts.forest_feature_importance,
        forecasts.pick_time_study,
        forecasts.predict_open_picks,
        forecasts.forecast_tour_times,
        forecasts.log_linear_model,
        forecasts.tune_forest,
        forecasts.compare_feature_sets,
        forecasts.backtest_forest,
        forecasts.compare_model_families,
        streams.stream_predict_durations,
        streams.stream_flag_outliers,
    ],
)
def test_empty_training_set_returns_no_rows(spark, empty_data, query):
    assert query(spark, empty_data).isEmpty()
