"""Test queries on small synthetic pick datasets against hand-calculated results."""

from datetime import date, datetime, timedelta
from math import sqrt

import pytest
from pytest import approx

from cartclock.plans import evaluation, exploration, features, profiles
from cartclock.schema import DURATION
from tests.samples import MONDAY, make_pick, values, write_tables


@pytest.fixture
def run(spark, tmp_path):
    return lambda query, picks, **options: query(
        spark, write_tables(tmp_path, picks=picks), **options
    )


def _days_after_monday(days):
    return MONDAY + timedelta(days=days)


def test_slow_days_rank_by_mean_duration_and_break_ties_by_earliest_date(run):
    picks = [
        make_pick(1, _days_after_monday(0)),
        make_pick(9, _days_after_monday(0)),
        make_pick(6, _days_after_monday(1)),
        make_pick(5, _days_after_monday(2)),
        make_pick(90_000, _days_after_monday(3)),
    ]
    assert sorted(
        values(run(exploration.picks_on_slow_days, picks, days=2), DURATION)
    ) == [1, 6, 9]


def test_extreme_values_are_distinct_and_counted(run):
    picks = [make_pick(weight=weight) for weight in (-1.0, 2.0, 2.0, 7.0, None)]
    weights_df = run(profiles.extreme_values, picks, count=2).filter(
        "column_name = 'weight'"
    )
    assert sorted(
        values(weights_df, "side", "place", "number_value", "value_count")
    ) == [
        ("highest", 1, 7, 1),
        ("highest", 2, 2, 2),
        ("lowest", 1, -1, 1),
        ("lowest", 2, 2, 2),
    ]


def test_missing_correlations_with_partially_overlapping_nulls(run):
    picks = [
        make_pick(weight=None, volume=None),
        make_pick(weight=None),
        make_pick(),
        make_pick(),
    ]
    stats_by_pair = {
        (a, b): stats
        for a, b, *stats in values(run(profiles.missing_correlations, picks))
    }
    # Correlation is the covariance (1/4 - 1/2 * 1/4) over the square root of the variance product (1/4 * 3/16).
    assert stats_by_pair["volume", "weight"] == [1, approx(1 / sqrt(3))]
    assert stats_by_pair["to_pick", "weight"] == [0, None]


def test_feature_correlations_include_count_and_encoded_features(run):
    picks = [
        make_pick(1, to_pick=3.0),
        make_pick(2, to_pick=2.0),
        make_pick(3, to_pick=1.0, los_order_id=11, box_type="BIG"),
    ]
    ranked_correlations = values(
        run(profiles.feature_correlations, picks), "feature", "correlation"
    )
    # A column that differs only in the last of three rows has an absolute correlation of sqrt(3/4) with 1, 2, 3.
    expected_corr = sqrt(3) / 2
    assert ranked_correlations[:6] == [
        ("to_pick", approx(-1)),
        ("box_type_BIG", approx(expected_corr)),
        ("box_type_RED", approx(-expected_corr)),
        ("los_order_id", approx(-expected_corr)),
        ("pick_amount_in_order", approx(-expected_corr)),
        ("art_amount", None),
    ]


def test_cramers_v_of_two_by_two_tables(run):
    observations = (
        [("RED", 1.0)] * 3 + [("RED", 2.0), ("BIG", 1.0)] + [("BIG", 2.0)] * 3
    )
    picks = [
        make_pick(1 if box == "RED" else 5, box_type=box, to_pick=quantity)
        for box, quantity in observations
    ]
    stats_by_pair = {
        (a, b): stats
        for a, b, *stats in values(run(profiles.category_associations, picks))
    }
    assert stats_by_pair["box_type", "to_pick"] == [8, approx((3 * 3 - 1 * 1) / 16)]
    assert stats_by_pair["band", "box_type"] == [8, approx(1)]
    assert stats_by_pair["band", "box_position_on_cart"] == [8, None]


def test_trend_confidence_band_for_three_point_regression(run):
    picks = [
        make_pick(seconds, weight=1.0, volume=x)
        for x, seconds in [(0.0, 1), (1.0, 3), (2.0, 2), (3.0, 1_800)]
    ]
    band = sorted(values(run(profiles.trend_confidence_band, picks)))
    # The fitted line is 1.5 + x / 2. The residual sum of squares is 1.5, and the leverage at each endpoint is 5/6.
    margin_of_error = 1.959964 * sqrt(1.5 * 5 / 6)
    assert band[0] == approx((0, 0, 1.5, 1.5 - margin_of_error, 1.5 + margin_of_error))
    assert band[-1] == approx(
        (99, 2, 2.5, 2.5 - margin_of_error, 2.5 + margin_of_error)
    )


def test_duration_driver_report_deduplicates_overlapping_lowest_and_highest_values(run):
    measures = [
        (1.0, 0.5, 1),
        (1.0, 1.5, 2),
        (2.0, 2.5, 4),
        (2.0, 2.4, 9),
        (3.0, 3.0, 5),
        (3.0, 4.0, 5),
        (3.0, 5.0, 7),
    ]
    picks = [
        make_pick(seconds, to_pick=quantity, weight=weight)
        for quantity, weight, seconds in measures
    ]
    report = sorted(values(run(exploration.duration_driver_report, picks, count=2)))

    def get_report_rows(column, statistic):
        return [
            (rank, key, seconds)
            for *group_key, rank, _, key, seconds in report
            if group_key == [column, statistic]
        ]

    assert get_report_rows("to_pick", "median") == [(1, 1, 1.5), (2, 2, 6.5), (3, 3, 5)]
    assert get_report_rows("weight", "median") == [
        (1, 0, 1),
        (2, 2, 4),
        (3, 4, 5),
        (4, 5, 7),
    ]
    assert get_report_rows("weight", "mean") == [
        (1, 0, 1),
        (2, 2, 5),
        (3, 4, 5),
        (4, 5, 7),
    ]


def test_duration_bands_include_upper_bound_and_last_band_ends_at_multiple_of_ten(run):
    picks = [
        make_pick(seconds)
        for seconds in (0, 0.000001, 2, 2.000001, 600, 600.000001, 610, 619)
    ]
    assert sorted(values(run(features.duration_bands, picks).drop("los_pick_id"))) == [
        (0, None, None, None),
        (0.000001, 1, 0, 2),
        (2, 1, 0, 2),
        (2.000001, 2, 2, 3),
        (600, 9, 60, 600),
        (600.000001, 10, 600, 610),
        (610, 10, 600, 610),
        (619, None, None, None),
    ]


def test_rounded_measures_round_half_to_even(run):
    picks = [
        make_pick(weight=w, volume=v)
        for w, v in [(0.5, 5.0), (1.5, 2.5), (-2.5, 3.0), (None, 3.5)]
    ]
    columns = [
        "rounded_weight",
        "rounded_volume",
        "volume_weight_product",
        "rounded_product",
    ]
    expected = [(0, 5, 2, 0), (2, 2, 4, 4), (-2, 3, -8, -6), (None, 4, None, None)]
    assert values(run(features.rounded_measures, picks), *columns) == expected


def test_top_ids_rank_by_count_and_break_ties_by_smallest_id(run):
    ids = [(9, None), (9, None), (5, None), (7, 1), (None, 2), (None, 3), (None, 3)]
    top_ids_df = run(
        features.top_id_categories,
        [make_pick(art_id=art_id, tour_id=tour_id) for art_id, tour_id in ids],
        count=2,
    )
    assert values(top_ids_df, "top_art_id", "top_tour_id") == [
        (9, -1),
        (9, -1),
        (5, -1),
        (-1, 1),
        (-1, -1),
        (-1, 3),
        (-1, 3),
    ]


def test_trims_only_durations_above_twice_the_overall_mean(run):
    picks = [
        make_pick(1),
        make_pick(10),
        *(make_pick(seconds, datetime(2020, 2, 3)) for seconds in (1, 2, 11)),
    ]
    assert sorted(values(run(exploration.trim_outbursts, picks))) == [
        (date(2020, 1, 1), 10, 2, 0, 5.5, 5.5),
        (date(2020, 2, 1), 10, 3, 1, approx(14 / 3), 1.5),
    ]


def test_duplicate_in_later_export_is_not_counted_as_new_version(run):
    first_export_date = date(2020, 1, 7)
    later_export_date = date(2020, 2, 1)
    picks = [
        make_pick(),
        make_pick(),
        make_pick(export_date=later_export_date),
        make_pick(los_pick_id=2),
        make_pick(los_pick_id=2, weight=None),
    ]
    picks += [
        make_pick(los_pick_id=3),
        make_pick(los_pick_id=None),
        make_pick(los_pick_id=None),
    ]
    assert sorted(values(run(profiles.repeated_pick_ids, picks))) == [
        (1, 3, 1, first_export_date, later_export_date),
        (2, 2, 2, first_export_date, first_export_date),
    ]


def test_baseline_falls_back_to_overall_median(run):
    train_picks = [make_pick(2), make_pick(4), make_pick(9, to_pick=2.0)]
    scores_df = run(
        evaluation.median_baseline_scores,
        [
            *train_picks,
            make_pick(4, _days_after_monday(1)),
            make_pick(8, _days_after_monday(2), box_type="new"),
        ],
    )
    # Predictions for the two test picks are 3 and 4 seconds, underestimating by 1 and 4 seconds.
    assert sorted(values(scores_df, "margin", "accuracy")) == [
        (1, 0),
        (1.5, 50),
        (2, 50),
        (3, 50),
        (5, 100),
    ]
    assert set(values(scores_df, "mape", "median_ape")) == {(37.5, 37.5)}


def test_history_features_use_only_picks_completed_before_current_pick_starts(run):
    def make_timestamp(offset_seconds):
        return MONDAY + timedelta(seconds=offset_seconds)

    picks = [
        make_pick(4),
        make_pick(4),
        make_pick(7, make_timestamp(4), tour_id=None),
        make_pick(60, make_timestamp(5), art_id=None),
        make_pick(0, make_timestamp(11.5)),
    ]
    history_df = run(features.history_features, picks).orderBy("pick_start_date")
    assert values(history_df, *history_df.columns[-5:]) == [
        *[(0, None, 0, None, None)] * 3,
        (0, None, 2, 4, 1),
        (3, 5, 2, 4, 7.5),
    ]


def test_feature_drift_for_numeric_and_categorical_columns(run):
    train_picks = [
        make_pick(weight=weight, box_type=box)
        for weight, box in [(1.0, "RED"), (3.0, None)]
    ]
    test_values = [(None, "RED"), (2.0, "RED"), (4.0, "RED"), (5.0, "red")]
    test_picks = [
        make_pick(start=_days_after_monday(1 + i % 2), weight=weight, box_type=box)
        for i, (weight, box) in enumerate(test_values)
    ]
    drift = {
        name: stats
        for name, *stats in values(
            run(features.feature_drift, train_picks + test_picks)
        )
    }
    assert (drift["weight"], drift["box_type"], drift["volume"]) == (
        [2, 4, 0.5, 3],
        [2, 4, 0.5, 1],
        [2, 4, 0, 0],
    )
