"""End-to-end job tests on synthetic picks, with size thresholds lowered to force the large-input plans."""

from datetime import timedelta
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.ml.clustering import KMeans
from pyspark.ml.regression import RandomForestRegressor

from cartclock.jobs import experiments
from cartclock.jobs.deliveries import LatestPicks
from cartclock.models.binned import BinnedTrees
from cartclock.models.forest import ForestSettings
from cartclock.operators.cleaning import valid_picks
from cartclock.operators.history import with_history
from cartclock.plans import forecasts, streams
from cartclock.schema import END, PREDICTED_SECONDS, START, TRUE_SECONDS
from cartclock.session import BROADCAST_BYTES_SETTING, TASK_ROWS_SETTING
from cartclock.sources.csv_snapshot import read_csv_snapshot, write_csv_snapshot
from tests.samples import (
    MONDAY,
    delivered,
    create_df,
    make_pick,
    settings,
    values,
    write_tables,
)

# Ten dates, four of them in the training set. Each pick's duration in seconds is twice its quantity.
PICKS = [
    make_pick(2 * quantity, MONDAY + timedelta(day), to_pick=quantity)
    for day in range(10)
    for quantity in (1.0, 4.0)
] * 20


@pytest.fixture
def streamed(spark, tmp_path, monkeypatch):
    """Yield a directory with ``PICKS``, lowering the large-input threshold to 150 rows and failing fits that cache their input."""
    for estimator_class in (KMeans, RandomForestRegressor):
        monkeypatch.setattr(
            estimator_class, "fit", lambda *_: pytest.fail("all rows would be cached")
        )
    with settings(spark, {TASK_ROWS_SETTING: "150"}):
        yield write_tables(
            tmp_path,
            picks=[*PICKS, PICKS[1] | {END: None}],
            pick_feed=[*map(delivered, PICKS[:2])],
        )


def _assert_predictions_close(predictions, rows):
    actual, predicted = np.array(values(predictions, TRUE_SECONDS, PREDICTED_SECONDS)).T
    assert len(actual) == rows
    np.testing.assert_allclose(predicted, actual, rtol=1e-5)


def test_only_predictive_feature_has_importance(spark, streamed):
    importances = dict(
        values(
            forecasts.forest_feature_importance(spark, streamed),
            "feature",
            "importance",
        )
    )
    assert importances.pop("to_pick") == 1 and list(importances.values()) == [0] * 11


def test_study_scores_every_test_row(spark, streamed):
    scores = values(
        forecasts.pick_time_study(spark, streamed),
        "train_rows",
        "test_rows",
        "accuracy",
        "mape",
    )
    assert scores == [(160, 240, 100, pytest.approx(0, abs=1e-3))] * 5


def test_tuning_selects_smallest_forest_with_zero_error(spark, streamed):
    chosen = values(
        forecasts.tune_forest(spark, streamed).filter("chosen"),
        "max_depth",
        "feature_share",
        "test_error",
    )
    assert chosen == [(5, 1.0, pytest.approx(0, abs=1e-9))]


def test_both_feature_sets_use_all_training_rows(spark, streamed):
    errors = values(
        forecasts.compare_feature_sets(spark, streamed), "train_rows", "test_error"
    )
    assert errors == [(160, pytest.approx(0, abs=1e-9))] * 2


def test_saved_large_forest_scores_stream(spark, streamed):
    _assert_predictions_close(streams.stream_predict_durations(spark, streamed), rows=2)


def test_saved_large_forest_predicts_open_picks(spark, streamed):
    (prediction,) = forecasts.predict_open_picks(spark, streamed).collect()
    assert prediction[PREDICTED_SECONDS] == pytest.approx(8, rel=1e-5)


def test_tour_forecast_sums_pick_predictions(spark, streamed):
    _assert_predictions_close(forecasts.forecast_tour_times(spark, streamed), rows=1)


def test_snapshot_files_respect_task_row_limit(spark, tmp_path):
    with settings(spark, {TASK_ROWS_SETTING: "150"}):
        write_csv_snapshot(
            valid_picks(create_df(spark, PICKS)).coalesce(1), str(tmp_path)
        )
    assert sorted(
        file.read_text().count("\n") - 1 for file in tmp_path.rglob("*.csv")
    ) == [100, 150, 150]
    assert read_csv_snapshot(spark, str(tmp_path)).count() == 400


def test_history_plan_has_no_join(spark, capsys):
    picks = [
        make_pick(seconds, MONDAY + timedelta(seconds=start))
        for start, seconds in [(0, 4), (4, 2), (9, 1)]
    ]
    history_df = with_history(valid_picks(create_df(spark, picks)))
    history_df.explain()
    assert "Join" not in capsys.readouterr().out
    actual = values(
        history_df.orderBy(END), "art_prior_count", "tour_prior_seconds", "gap_seconds"
    )
    assert actual == [(0, None, None), (0, None, None), (2, 3.0, 3.0)]


def test_read_after_large_merge_needs_no_join(spark, tmp_path, capsys):
    latest_picks = LatestPicks(spark, str(tmp_path))
    latest_picks.initialise(
        create_df(
            spark, [make_pick(los_pick_id=pick_id) for pick_id in (1, 2, 1 << 23)]
        )
    )
    with settings(spark, {BROADCAST_BYTES_SETTING: "0"}):
        latest_picks.merge(
            create_df(
                spark,
                [delivered(make_pick(los_pick_id=pick_id)) for pick_id in (2, 3)],
                "pick_feed",
            )
        )
    merged_df = latest_picks.table.read()
    merged_df.explain()
    assert "Join" not in capsys.readouterr().out
    expected = [(1, "picks"), (2, "pick_feed"), (3, "pick_feed"), (1 << 23, "picks")]
    assert sorted(values(merged_df, "los_pick_id", "source")) == expected


def test_tuning_trains_only_deepest_forests(spark, streamed, monkeypatch):
    monkeypatch.setattr(BinnedTrees, "grow", grow_spy := Mock(wraps=BinnedTrees.grow))
    assert forecasts.tune_forest(spark, streamed).count() == 4
    assert [call.args[2].max_depth for call in grow_spy.call_args_list] == [10, 10]


def test_feature_comparison_drops_unused_columns_and_time_of_day_before_staging(
    spark, monkeypatch
):
    monkeypatch.setattr(
        experiments, "stage", stage_spy := Mock(wraps=experiments.stage)
    )
    picks = [
        make_pick(2, MONDAY + timedelta(day, second))
        for day in range(4)
        for second in range(3)
    ]
    comparison_df = experiments.compare_features(
        valid_picks(create_df(spark, picks)), ForestSettings(trees=1, max_depth=1)
    )
    assert values(comparison_df, "train_rows", "test_rows") == [(3, 9)] * 2
    frequencies_df, features_df = (call.args[0] for call in stage_spy.call_args_list)
    assert (
        END not in frequencies_df.columns
        and features_df.select(START).distinct().count() == 4
    )


def _track_checkpointed_columns(spark, monkeypatch):
    """Return a set that collects the column names of all subsequent checkpoints, which are stored uncompressed."""
    dataframe_class = type(spark.range(0))
    checkpointed_columns = set()
    original_checkpoint = dataframe_class.checkpoint
    monkeypatch.setattr(
        dataframe_class,
        "checkpoint",
        lambda rows: checkpointed_columns.update(rows.columns)
        or original_checkpoint(rows),
    )
    return checkpointed_columns


def test_history_generates_end_events_after_shuffle_into_bounded_partitions(
    spark, capsys
):
    picks = [
        make_pick(
            1, MONDAY + timedelta(minutes=n), art_id=n % 20, tour_id=n % 30 or None
        )
        for n in range(60)
    ]
    with settings(spark, {TASK_ROWS_SETTING: "10"}):
        history_df = with_history(valid_picks(create_df(spark, picks)))
    history_df.explain()
    post_shuffle_plan, shuffle_plan = capsys.readouterr().out.split("Exchange")
    assert "Generate" in post_shuffle_plan and ", 7)" in shuffle_plan.splitlines()[0]
    actual = values(history_df.orderBy(END), "art_prior_count", "tour_prior_count")
    assert actual == [(n // 20, int(n > 30)) for n in range(60)]
