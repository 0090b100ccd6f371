"""Test that history features need few scans of the picks, regardless of key distribution. All data is synthetic."""

from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from cartclock.operators.history import with_history
from cartclock.schema import END, START
from cartclock.session import TASK_ROWS_SETTING
from tests.samples import MONDAY, create_df, make_pick, settings, values

HISTORY_FEATURE_COLUMNS = (
    "art_prior_count",
    "art_prior_seconds",
    "tour_prior_count",
    "tour_prior_seconds",
    "gap_seconds",
)
# Covers overlapping, back-to-back, zero-duration and duplicate picks, and nulls in either key.
PICKS = [
    make_pick(
        n % 7,
        MONDAY + timedelta(seconds=n // 2),
        los_pick_id=n,
        art_id=n % 5 or None,
        tour_id=n % 4 or None,
    )
    for n in [*range(60), *range(10)]
]


@pytest.fixture(autouse=True)
def small_tasks(spark):
    with settings(spark, {TASK_ROWS_SETTING: "40"}):
        yield


def _assert_history_matches_expected(history_df, picks):
    def compute_expected_features(row):
        features = [row["los_pick_id"]]
        for key in ("art_id", "tour_id"):
            prior_picks = [
                other
                for other in picks
                if row[key] and other[key] == row[key] and other[END] < row[START]
            ]
            total_seconds = sum(
                (other[END] - other[START]).total_seconds() for other in prior_picks
            )
            features += [
                len(prior_picks),
                total_seconds / len(prior_picks) if prior_picks else None,
            ]
        return *features, min(
            ((row[START] - other[END]).total_seconds() for other in prior_picks),
            default=None,
        )

    assert Counter(
        values(history_df, "los_pick_id", *HISTORY_FEATURE_COLUMNS)
    ) == Counter(map(compute_expected_features, picks))


def test_row_count_and_stats_for_both_keys_share_one_scan(spark, counting_passes):
    picks = [*PICKS, *[make_pick(art_id=None, tour_id=None)] * 50]
    df, get_scan_count = counting_passes(create_df(spark, picks))
    _assert_history_matches_expected(with_history(df), picks)
    assert get_scan_count() == 3


def test_few_null_keys_need_no_extra_scan(spark, counting_passes, capsys):
    df, get_scan_count = counting_passes(create_df(spark, PICKS))
    history_df = with_history(df)
    history_df.explain()
    _assert_history_matches_expected(history_df, PICKS)
    assert (get_scan_count(), capsys.readouterr().out.count("FileScan")) == (2, 1)


def test_null_keys_are_spread_across_partitions(spark):
    picks = [row | {"tour_id": None} for row in PICKS[:40]]
    partition_sizes = Counter(
        values(with_history(create_df(spark, picks)).select(F.spark_partition_id()))
    )
    assert max(partition_sizes.values()) <= 20


@pytest.mark.parametrize(
    ("hot_rows", "keyless_rows", "expected_passes"),
    [(45, 0, 3), (45, 45, 4), (100, 0, 6)],
)
def test_hot_key_rows_are_scanned_once_unless_they_are_the_majority(
    spark, counting_passes, hot_rows, keyless_rows, expected_passes
):
    hot_key_picks = [
        make_pick(2, MONDAY + timedelta(seconds=n // 3), art_id=9, tour_id=9)
        for n in range(hot_rows)
    ]
    picks = [
        *PICKS,
        *hot_key_picks,
        *[make_pick(art_id=None, tour_id=None)] * keyless_rows,
    ]
    df, get_scan_count = counting_passes(create_df(spark, picks))
    _assert_history_matches_expected(with_history(df), picks)
    assert get_scan_count() == expected_passes


def test_empty_input_returns_empty_history(spark):
    assert with_history(create_df(spark, [])).isEmpty()
