"""Example-based tests for error-prone rules, and accuracy guarantees of the approximate queries."""

from collections import Counter
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartclock.jobs.explore import Correlations, GroupStatistic, CategoryShares, explore
from cartclock.models.encoding import FEATURES_COLUMN, Encoder, build_model_tables
from cartclock.operators import frequencies, scoring
from cartclock.operators.cleaning import valid_picks
from cartclock.operators.features import NUMERIC_FEATURES, build_features
from cartclock.operators.splitting import (
    HALF_SPLIT,
    STUDY_SPLIT,
    assign_date_splits,
    split_by_date,
)
from cartclock.plans import exploration, features, profiles
from cartclock.plans.inputs_sql import VALID, VALID_IN_STUDY_YEAR
from cartclock.schema import DURATION, ID_COLUMNS, LOG_COLUMNS
from cartclock.sources.tables import create_small_df
from tests.comparing import connect_duckdb
from tests.samples import MONDAY, create_df, make_pick, values, write_tables

PAIRS = [
    (2.0, 2.0),
    (5.0, 5.5),
    (10.0, 11.0),
    (15.0, 18.0),
    (15.0, 25.0),
    (21.0, 19.0),
    (40.0, 50.0),
    (None, 1.0),
]


def test_id_frequencies_exclude_rows_filtered_by_earlier_id_columns(spark):
    ids = [
        (10, 100, 7),
        (10, None, 7),
        (None, 100, 7),
        (11, 100, None),
        (12, 100, 7),
        (13, 101, 8),
    ]
    frequencies_df = frequencies.with_frequencies(
        create_small_df(spark, ids, "los_order_id long, art_id long, tour_id long")
    )
    collapsed_df = frequencies.collapse_rare_ids(
        frequencies_df, frequencies.RarityThresholds(order=1, article=1, tour=1)
    )
    assert sorted(values(collapsed_df)) == [
        (-1, -1, -1, 1, 1, 1),
        (-1, 100, 7, 1, 3, 2),
        (10, 100, 7, 2, 3, 2),
    ]
    pairs_collapsed_df = frequencies.collapse_rare_ids(
        frequencies_df, frequencies.RarityThresholds(order=2)
    )
    assert sorted(values(pairs_collapsed_df, "los_order_id")) == [-1, 12, 13]


@pytest.mark.parametrize(
    "dates, fractions, training",
    [
        (30, STUDY_SPLIT, 14),
        (30, HALF_SPLIT, 7),
        (90, STUDY_SPLIT, 43),
        (2, STUDY_SPLIT, 0),
    ],
)
def test_split_fractions_apply_sequentially_in_double_precision(
    spark, dates, fractions, training
):
    picks = create_df(
        spark,
        [make_pick(start=MONDAY + timedelta(days=2 * day)) for day in range(dates)],
    )
    assert [split_df.count() for split_df in split_by_date(picks, fractions)] == [
        training,
        dates - training,
    ]
    assert (
        assign_date_splits(picks, {"side": fractions}).where("side = 'train'").count()
        == training
    )


@pytest.mark.parametrize(
    "measure, margin, expected",
    [
        ("macro_banded", 1, 100 * (2 / 3 + 2 / 2 + 1 / 2) / 3),
        ("pooled_banded", 1, 100 * 4 / 7),
        ("relative", 0.25, 100 * 6 / 7),
        ("absolute", 1, 100 * 2 / 7),
        (lambda actual, predicted, margin: F.max(predicted - actual) + margin, 1, 11),
    ],
)
def test_accuracy_measures(spark, measure, margin, expected):
    pairs_df = create_small_df(
        spark, PAIRS, "true_seconds double, predicted_seconds double"
    )
    (scores,) = values(
        scoring.score(pairs_df, [], measure, [margin]),
        "pair_count",
        "accuracy",
        "mape",
        "median_ape",
    )
    assert scores == pytest.approx((7, expected, 20.170068, 10))


def test_rejects_unknown_accuracy_measure(spark):
    with pytest.raises(ValueError, match="Unknown accuracy measure 'print'"):
        scoring.score(spark.range(1), measure="print")


def test_profile_report_is_consistent_with_input(spark, awkward_data):
    report = profiles.profile_report(spark, awkward_data).toPandas()
    [(pick_count,)] = (
        connect_duckdb(awkward_data)
        .sql(f"WITH {VALID_IN_STUDY_YEAR} SELECT count(*) FROM valid")
        .fetchall()
    )

    def get_metrics(section, measure):
        return report[(report.section == section) & (report.measure == measure)]

    assert not report.duplicated(["section", "column_name", "item", "measure"]).any()
    assert get_metrics("overview", "row_count").value.item() == pick_count
    assert get_metrics("missing_patterns", "row_count").value.sum() == pick_count
    assert (
        get_metrics("histograms", "value_count")
        .groupby("column_name")
        .value.sum()[DURATION]
        == pick_count
    )
    assert get_metrics("duplicates", "copies").value.max() == 600
    assert len(get_metrics("alerts", "duplicate_rows")) == 1


def test_explore_analyses_requested_columns(spark):
    rows = [
        make_pick(1, weight=2.0),
        make_pick(2, weight=2.0),
        make_pick(9, weight=2.0),
        make_pick(4, weight=2.5, box_type="BIG"),
    ]
    analyses = [
        GroupStatistic("weight"),
        CategoryShares("box_type"),
        Correlations(["box_type"]),
    ]
    analyses.append({"kind": "histogram", "column": DURATION})
    results = values(
        explore(
            valid_picks(
                create_df(spark, [*rows, make_pick(4, weight=None, box_type=None)])
            ),
            analyses,
        )
    )
    assert sorted(row for row in results if row[0] != "histogram") == [
        ("correlation", "", "box_type_BIG", 5, 0),
        ("correlation", "", "box_type_RED", 5, 0),
        ("median", "", "2", 3, 2),
        ("median", "", "2.5", 1, 4),
        ("share", "", "BIG", 1, 25),
        ("share", "", "RED", 3, 75),
    ]
    assert [row[3] for row in sorted(results) if row[0] == "histogram"] == [
        1,
        1,
        0,
        2,
        0,
        0,
        0,
        0,
        0,
        1,
    ]
    with pytest.raises(ValueError, match="Unknown statistic 'mode'"):
        GroupStatistic("weight", "mode")


def test_one_hot_encodes_only_known_categories(spark):
    train_df = create_df(
        spark, [make_pick(box_type=name) for name in ("b", "B", "ä", None)]
    )
    encoder = Encoder.fit(train_df, ["weight", "box_type"])
    assert values(encoder.feature_names(spark), "feature") == [
        "weight",
        "box_type_B",
        "box_type_b",
        "box_type_ä",
    ]
    test_df = create_df(
        spark,
        [
            make_pick(box_type="b"),
            make_pick(box_type="new", weight=None),
            make_pick(box_type=None),
        ],
    )
    assert [
        list(vector) for vector in values(encoder.add_vector(test_df), FEATURES_COLUMN)
    ] == [
        [0.5, 0, 1, 0],
        [0, 0, 0, 0],
        [0.5, 0, 0, 0],
    ]


def test_model_tables_have_no_target_leakage(spark):
    picks = valid_picks(
        create_df(
            spark, [make_pick(start=MONDAY + timedelta(days=day)) for day in range(5)]
        )
    )
    train, test, feature_names = build_model_tables(build_features(picks))
    assert (
        train.columns
        == test.columns
        == ["los_pick_id", *NUMERIC_FEATURES, "box_flags", DURATION]
    )
    assert (train.count(), test.count(), values(feature_names, "feature")) == (
        2,
        3,
        [*NUMERIC_FEATURES, "box_type_RED"],
    )


@pytest.mark.parametrize(
    "query, rows",
    [
        (exploration.box_type_share, 0),
        (exploration.describe_duration, 0),
        (exploration.duration_band_counts, 9),
        (exploration.duration_driver_report, 0),
        (exploration.explore_columns, 6),
        (exploration.histogram_by_width, 0),
        (features.feature_drift, 0),
        (features.history_features, 0),
        (features.rare_id_summary, 3),
        (features.train_test_tables, 0),
        (profiles.approx_distinct_ids, 1),
        (profiles.column_profile, 10),
        (profiles.correlated_pairs, 36),
        (profiles.linear_trend, 1),
        (profiles.rank_correlations, 4),
        (profiles.seeded_sample, 0),
        (profiles.table_profile, 1),
        (profiles.target_correlation, 10),
    ],
)
def test_empty_input_returns_only_fixed_rows(spark, empty_data, query, rows):
    assert len(query(spark, empty_data).collect()) == rows


def test_sample_larger_than_table_returns_all_rows(spark, awkward_data):
    sampled_rows = values(profiles.seeded_sample(spark, awkward_data))
    samples_by_size = {
        size: Counter(row[1:] for row in sampled_rows if row[0] == size)
        for size in (1000, 10_000)
    }
    valid = connect_duckdb(awkward_data).sql(
        f"WITH {VALID} SELECT {', '.join(LOG_COLUMNS)}, {DURATION} FROM valid"
    )
    assert samples_by_size[10_000] == Counter(valid.fetchall())
    assert (
        samples_by_size[1000].total() == 1000
        and samples_by_size[1000] <= samples_by_size[10_000]
    )


@pytest.mark.parametrize("data", ["medium_data", "awkward_data"])
def test_sketches_stay_within_error_bounds(spark, request, data):
    data_dir = request.getfixturevalue(data)
    picks = connect_duckdb(data_dir).sql(f"WITH {VALID} FROM valid").df()

    quantiles = profiles.approx_duration_quantiles(spark, data_dir).collect()
    assert len(quantiles) == 5 * picks.box_type.nunique()
    for box_type, fraction, count, seconds in quantiles:
        durations = picks[picks.box_type == box_type][DURATION]
        assert count == len(durations)
        assert (durations < seconds).sum() <= (fraction + 0.001) * count + 1
        assert (durations <= seconds).sum() >= (fraction - 0.001) * count - 1

    picks_by_period = {
        "all": picks,
        **dict(list(picks.groupby(picks.pick_start_date.dt.strftime("%Y-%m")))),
    }
    assert {
        period: counts
        for period, *counts in profiles.approx_distinct_ids(spark, data_dir).collect()
    } == {
        period: [
            len(rows),
            *(pytest.approx(rows[name].nunique(), rel=0.05) for name in ID_COLUMNS),
        ]
        for period, rows in picks_by_period.items()
    }
