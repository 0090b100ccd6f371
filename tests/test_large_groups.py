"""Test that the skew-handling operators return exactly the same results as naive implementations."""

import random
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartclock.operators.frames import repeat_rows, merge_on_keys, union_all
from cartclock.operators.quantiles import exact_quantiles, compute_quantile
from cartclock.operators.ranking import (
    with_row_numbers,
    with_running_totals,
    top_n_per_group,
)
from cartclock.operators.skew import GROUP_ROWS, find_large_groups, join_lookup
from cartclock.session import TASK_ROWS_SETTING
from cartclock.sources.tables import create_small_df
from tests.samples import settings, values

QUANTILES = {"least": 0, "low": 0.05, "middle": 0.5, "high": 0.95, "most": 1}
NO_COALESCE_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "32",
}


@pytest.fixture(params=["small plan", "huge plan"])
def either_plan(request):
    if request.param == "huge plan":
        request.getfixturevalue("as_if_huge")


def _get_max_partition_size(df):
    return max(
        Counter(
            row.task for row in df.withColumn("task", F.spark_partition_id()).collect()
        ).values()
    )


def test_quantiles_are_exact_for_any_distribution(spark, either_plan):
    rng = random.Random(0)
    groups = {
        "long tail": [rng.lognormvariate(0, 3) for _ in range(3000)],
        "close together": [6e8 + rng.random() for _ in range(3000)],
        "adjacent doubles": [1 + step * 2**-52 for step in range(2000)],
        "both signs": [
            rng.choice([0.0, -0.0, rng.gauss(0, 1), rng.gauss(0, 1e-300)])
            for _ in range(2001)
        ],
        "two values": [1.0, 1e300] * 500,
        "constant": [0.1] * 500,
        "few": [1.0, 2.0, 3.0, 10.0],
        None: [float(value) for value in range(500)],
    }
    rows = [
        (key, value) for key, group in groups.items() for value in [*group, None]
    ] + [("no values", None)]
    df = create_small_df(spark, rows, "key string, x double")
    actual = {
        key: stats
        for key, *stats in exact_quantiles(
            df, ["key"], "x", QUANTILES, count_as="n"
        ).collect()
    }
    assert actual.keys() == groups.keys()
    for key, group in groups.items():
        expected = [len(group), *np.quantile(group, list(QUANTILES.values()))]
        np.testing.assert_allclose(
            actual[key], expected, rtol=1e-15 if key == "adjacent doubles" else 1e-13
        )


def test_weighted_quantile_matches_repeated_values(spark, either_plan):
    rng = random.Random(1)
    rows = [(rng.random(), rng.randrange(1, 50)) for _ in range(500)]
    expected = np.quantile(np.repeat(*zip(*rows)), 0.3)
    assert compute_quantile(
        create_small_df(spark, rows, "x double, n bigint"), "x", 0.3, "n"
    ) == pytest.approx(expected, 1e-12)


def test_quantile_returns_none_for_empty_input_and_rejects_invalid_fraction(spark):
    empty_df = create_small_df(spark, [], "x double")
    assert compute_quantile(empty_df, "x", 0.5) is None
    with pytest.raises(ValueError, match="between 0 and 1"):
        compute_quantile(empty_df, "x", 95)


def test_running_totals_follow_sort_order_within_each_group(spark, either_plan):
    rng = random.Random(2)
    rows = [
        (rng.choice([1, None, rng.randrange(99)]), step, rng.randrange(9))
        for step in range(900)
    ]
    df = create_small_df(spark, rows, "key int, step int, amount int")
    totals_df = with_running_totals(
        df, ["key"], [F.desc("step")], {"total": F.col("amount")}, size_as="size"
    )

    groups = defaultdict(list)
    for row in reversed(rows):
        groups[row[0]].append(row)
    expected = {
        (*row, total, len(group))
        for group in groups.values()
        for row, total in zip(group, accumulate(amount for *_, amount in group))
    }
    assert Counter(values(totals_df)) == Counter(expected)


def test_row_numbering_spreads_duplicates_across_partitions(spark):
    duplicates_df = spark.range(0, 16_000, numPartitions=16).select(
        (F.col("id") * 0).alias("key"), F.lit(1).alias("step")
    )
    with settings(spark, {TASK_ROWS_SETTING: "1000", **NO_COALESCE_CONF}):
        numbered_df = with_row_numbers(duplicates_df, ["key"], ["step"], "number")
        assert sorted(values(numbered_df, "number")) == list(range(1, 16_001))
        assert _get_max_partition_size(numbered_df) <= 4_000


def test_large_top_n_spreads_hot_key_across_partitions(spark):
    with settings(spark, {TASK_ROWS_SETTING: "1000", **NO_COALESCE_CONF}):
        top_df = top_n_per_group(
            spark.range(8_000).withColumn("key", F.col("id") * 0),
            ["key"],
            [F.desc("id")],
            6_000,
        )
        assert sorted(values(top_df, "place", "id")) == [
            (rank, 8_000 - rank) for rank in range(1, 6_001)
        ]
        assert _get_max_partition_size(top_df) <= 3_000


def test_sampling_detects_hot_key_among_small_groups(spark):
    df = spark.range(3_000_000).select(
        F.when(F.col("id") % 3 > 0, F.col("id")).alias("key")
    )
    ((key, size),) = values(find_large_groups(df, ["key"]), "key", GROUP_ROWS)
    assert key is None and size == pytest.approx(1_000_000, rel=0.1)
    assert find_large_groups(df.dropna(), ["key"]) is None


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join(spark, either_plan, how):
    df = spark.range(900).withColumn(
        "key", F.expr("CASE id % 3 WHEN 0 THEN 6 WHEN 1 THEN id END")
    )
    lookup_df = spark.range(0, 600, 2).select(
        F.col("id").alias("key"), (-F.col("id")).alias("found")
    )
    assert Counter(values(join_lookup(df, lookup_df, ["key"], how))) == Counter(
        values(df.join(lookup_df, "key", how))
    )


def test_join_spreads_hot_key_across_partitions_when_lookup_is_too_large_to_broadcast(
    spark, as_if_huge
):
    skewed_df = spark.range(0, 16_000, numPartitions=16).select(
        (F.col("id") * 0).alias("key")
    )
    with settings(spark, NO_COALESCE_CONF):
        joined_df = join_lookup(
            skewed_df, spark.range(5).withColumn("key", F.col("id")), ["key"]
        )
        assert joined_df.count() == 16_000
        assert _get_max_partition_size(joined_df) <= 4_000


def test_repeat_rows_handles_large_count(spark):
    repeated_df = repeat_rows(
        create_small_df(spark, [(0,), (2,), (250_001,)], "times bigint"),
        F.col("times"),
        "copy",
    )
    summary_df = repeated_df.groupBy("times").agg(
        F.count("*"), F.count_distinct("copy"), F.min("copy"), F.max("copy")
    )
    assert sorted(values(summary_df)) == [
        (2, 2, 2, 0, 1),
        (250_001, 250_001, 250_001, 0, 250_000),
    ]


def test_union_and_merge_match_columns_by_name(spark):
    left_df = create_small_df(spark, [(1, "a"), (None, "b")], "key int, left string")
    right_df = create_small_df(spark, [(2.0, None)], "right double, key int")
    assert values(union_all([left_df, right_df])) == [
        (1, "a", None),
        (None, "b", None),
        (None, None, 2.0),
    ]
    assert set(values(merge_on_keys(["key"], left_df, right_df))) == {
        (1, "a", None),
        (None, "b", 2.0),
    }
