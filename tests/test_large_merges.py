"""Merges with too many keys to broadcast shuffle only the rows they may update. All picks are synthetic."""

from unittest.mock import Mock

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from cartclock.jobs.deliveries import LatestPicks
from cartclock.operators import skew
from cartclock.session import BROADCAST_BYTES_SETTING, TASK_ROWS_SETTING
from tests.samples import delivered, create_df, make_pick, settings, values

STORED_IDS = [i << 14 for i in range(2_000)]
INCOMING_IDS = [*STORED_IDS[:1_000:20], *range(1, 51)]


@pytest.fixture
def latest(spark, tmp_path):
    table = LatestPicks(spark, str(tmp_path))
    table.initialise(
        create_df(spark, [make_pick(los_pick_id=pick_id) for pick_id in STORED_IDS])
    )
    with settings(spark, {BROADCAST_BYTES_SETTING: "1000"}):
        yield table


@pytest.fixture
def delivery(spark):
    return create_df(
        spark,
        [
            delivered(make_pick(los_pick_id=pick_id))
            for pick_id in [*INCOMING_IDS, None] * 2
        ],
        "pick_feed",
    )


def _assert_merged(latest):
    expected = dict.fromkeys(STORED_IDS, "picks") | dict.fromkeys(
        INCOMING_IDS, "pick_feed"
    )
    assert sorted(values(latest.table.read(), "los_pick_id", "source")) == sorted(
        expected.items()
    )


def test_merge_prefilters_unmatched_rows_before_shuffle(latest, delivery, monkeypatch):
    monkeypatch.setattr(latest, "_winners", dedup_spy := Mock(wraps=latest._winners))
    latest.merge(delivery)
    assert 50 <= dedup_spy.call_args.args[0].filter("source = 'picks'").count() < 200
    _assert_merged(latest)


def test_failed_merge_leaves_table_intact_and_can_be_retried(
    latest, delivery, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(
        SparkRuntimeException, match="stopped"
    ):
        patch.setattr(
            latest,
            "_winners",
            lambda df, _: df.withColumn("source", F.raise_error("stopped")),
        )
        latest.merge(delivery)
    assert sorted(values(latest.table.read(), "los_pick_id")) == STORED_IDS
    for _ in range(2):
        latest.merge(delivery)
        _assert_merged(latest)


def test_partition_count_follows_row_count_with_many_small_id_ranges(
    spark, tmp_path, monkeypatch
):
    latest = LatestPicks(spark, str(tmp_path))
    monkeypatch.setattr(latest, "_winners", dedup_spy := Mock(wraps=latest._winners))
    with settings(spark, {TASK_ROWS_SETTING: "40"}):
        latest.initialise(
            create_df(spark, [make_pick(los_pick_id=i << 18) for i in range(400)])
        )
    assert dedup_spy.call_args.args[0].rdd.getNumPartitions() == 10
    assert latest.table.read().count() == 400


@pytest.mark.parametrize(("copies", "expected_passes"), [(2, 2), (100, 3)])
def test_initial_write_is_sized_in_one_scan(
    spark, tmp_path, counting_passes, copies, expected_passes
):
    ids = [i << 16 for i in range(-50, 150)]
    corrected_rows = [
        make_pick(los_pick_id=pick_id, weight=9.0, box_type=None)
        for pick_id in (0, None)
    ] * copies
    log_df, get_scan_count = counting_passes(
        create_df(
            spark,
            [*(make_pick(los_pick_id=pick_id) for pick_id in ids), *corrected_rows],
        )
    )
    latest = LatestPicks(spark, str(tmp_path))
    with settings(spark, {TASK_ROWS_SETTING: "40"}):
        latest.initialise(log_df)
    expected = [(pick_id, "RED" if pick_id else None) for pick_id in ids]
    assert sorted(values(latest.table.read(), "los_pick_id", "box_type")) == expected
    assert get_scan_count() == expected_passes


def test_small_merge_computes_incoming_ids_once(spark, latest, counting_passes):
    incoming_df = create_df(
        spark, [make_pick(los_pick_id=pick_id) for pick_id in [*INCOMING_IDS, None] * 2]
    )
    tracked_df, get_scan_count = counting_passes(
        incoming_df.withColumn("source", F.lit("pick_feed"))
    )
    with settings(spark, {BROADCAST_BYTES_SETTING: str(1 << 20)}):
        latest.table.merge(tracked_df, latest._winners)
    _assert_merged(latest)
    assert get_scan_count() == 3


@pytest.mark.parametrize(
    ("rows", "ids", "fits"),
    [(0, 1, True), (200_000, 30_000, True), (32_769, 32_769, False)],
)
def test_only_distinct_keys_count_towards_the_broadcast_limit(spark, rows, ids, fits):
    with settings(spark, {BROADCAST_BYTES_SETTING: str(1 << 20)}):
        assert (
            skew.fits_broadcast(
                spark.range(rows).selectExpr(f"nullif(id % {ids}, 0) AS key")
            )
            == fits
        )


@pytest.mark.parametrize("ids", [[], [None, None]])
def test_merge_without_ids_is_noop(spark, latest, ids):
    latest.merge(
        create_df(
            spark,
            [delivered(make_pick(los_pick_id=pick_id)) for pick_id in ids],
            "pick_feed",
        )
    )
    assert sorted(values(latest.table.read(), "los_pick_id", "source")) == [
        (pick_id, "picks") for pick_id in STORED_IDS
    ]


@pytest.mark.parametrize(
    ("ids", "is_divided"), [([1] * 100 + [2], False), (range(100), True)]
)
def test_id_range_is_split_for_distinct_ids_but_not_duplicates(
    spark, tmp_path, monkeypatch, ids, is_divided
):
    latest = LatestPicks(spark, str(tmp_path))
    monkeypatch.setattr(latest, "_winners", dedup_spy := Mock(wraps=latest._winners))
    with settings(spark, {TASK_ROWS_SETTING: "40"}):
        latest.initialise(
            create_df(spark, [make_pick(los_pick_id=pick_id) for pick_id in ids])
        )
    assert ("_part" in dedup_spy.call_args.args[1]) == is_divided
    assert sorted(values(latest.table.read(), "los_pick_id")) == sorted(set(ids))


def test_group_sizes_are_estimated_per_grouping_with_null_keys(spark):
    df = spark.range(100).selectExpr(
        "id", "if(id < 50, null, id) AS a", "if(id < 30, id, 7) AS b"
    )
    with settings(spark, {TASK_ROWS_SETTING: "40"}):
        row_count, (by_id, by_a, by_b, by_both) = skew.estimate_group_sizes(
            df, ["id"], ["a"], ["b"], ["b", "a"]
        )
        for small_df in (df.filter("id < 40"), df.filter("id < 0")):
            assert skew.estimate_group_sizes(small_df, ["a"], ["b"]) == (
                0,
                [None, None],
            )
    assert (row_count, by_id, by_both) == (100, None, None)
    assert (values(by_a), values(by_b)) == ([(None, 50)], [(7, 71)])


@pytest.mark.parametrize(("limit", "most_passing"), [(0, 20_000), (1 << 20, 2_000)])
def test_bloom_filter_split_preserves_rows_and_has_no_false_negatives(
    spark, limit, most_passing
):
    df = spark.range(20_000).selectExpr("id", "nullif(id - 10000, 0) AS key")
    keys_df = df.filter("id % 20 = 0").selectExpr("int(key) AS key")
    with settings(spark, {BROADCAST_BYTES_SETTING: str(limit)}):
        candidate_ids, unmatched_ids = (
            values(split_df, "id")
            for split_df in skew.split_by_bloom_filter(
                df, keys_df.union(keys_df), ["key"]
            )
        )
    assert sorted(candidate_ids + unmatched_ids) == list(range(20_000))
    assert (
        set(range(0, 20_000, 20)) <= set(candidate_ids)
        and len(candidate_ids) <= most_passing
    )


def test_empty_bloom_filter_matches_no_rows(spark):
    assert [
        split_df.count()
        for split_df in skew.split_by_bloom_filter(
            spark.range(5), spark.range(0), ["id"]
        )
    ] == [0, 5]
