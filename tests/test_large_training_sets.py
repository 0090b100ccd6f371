"""Training sets above the per-task row limit are streamed from storage and match MLlib's model quality."""

from datetime import date, datetime
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import functions as F

from cartclock.jobs import experiments
from cartclock.models import binned
from cartclock.models.blocks import unpack_blocks
from cartclock.models.encoding import Encoder
from cartclock.models.forest import Forest, ForestSettings, TrainingSet
from cartclock.models.trees import (
    SPLIT_DTYPE,
    FeatureBins,
    TreePaths,
    BatchRouter,
    bootstrap,
    extended,
    leaves,
    route_rows,
)
from cartclock.operators.cleaning import valid_picks
from cartclock.schema import DURATION, PREDICTED_SECONDS
from cartclock.session import TASK_ROWS_SETTING
from tests.samples import create_df, make_pick, settings, values

FEATURE_COLUMNS = ["to_pick", "weight", "box_type"]
SHALLOW_FOREST_SETTINGS = ForestSettings(trees=3, max_depth=3)


@pytest.fixture
def streamed(spark, monkeypatch):
    """Lower the per-task row limit to 40 and fail on MLlib forest fits, which cache their input."""
    monkeypatch.setattr(
        RandomForestRegressor, "fit", lambda *_: pytest.fail("all rows would be cached")
    )
    with settings(spark, {TASK_ROWS_SETTING: "40"}):
        yield


@pytest.fixture
def picks(spark):
    return spark.range(3_000, numPartitions=2).selectExpr(
        "id",
        "nullif(id % 7 - 3D, 0) AS to_pick",
        "id % 37 / 10 AS weight",
        "element_at(array('A', 'B', 'C', NULL), int(id % 4) + 1) AS box_type",
        f"exp(id % 7 / 2 + id % 37 / 90 + if(id % 4 = 1, 1, 0) + rand(0) / 10) AS {DURATION}",
    )


def _brute_force_tree_predictions(split_masks, labels, weights, depth):
    def compute_weighted_sse(mask):
        return np.sum(
            weights[mask]
            * (labels[mask] - np.average(labels[mask], weights=weights[mask])) ** 2
        )

    predictions = np.full(len(labels), np.average(labels, weights=weights))
    if depth:
        best_split = min(
            (mask for mask in split_masks if mask.any() and not mask.all()),
            key=lambda m: compute_weighted_sse(m) + compute_weighted_sse(~m),
        )
        for child_mask in (best_split, ~best_split):
            predictions[child_mask] = _brute_force_tree_predictions(
                split_masks[:, child_mask],
                labels[child_mask],
                weights[child_mask],
                depth - 1,
            )
    return predictions


def test_streamed_trees_match_brute_force_on_bootstrap_samples(picks, streamed):
    training = TrainingSet.prepare(
        picks.union(picks), Encoder.fit(picks, FEATURE_COLUMNS)
    )
    examples_table = pa.concat_tables(
        unpack_blocks(training.examples.table.toArrow().to_batches())
    )
    *columns, labels, row_seeds = (
        column.to_numpy() for column in examples_table.columns
    )
    assert (
        len(row_seeds) == len(set(row_seeds)) == 6_000
    ), "every copy is drawn by itself"
    assert [len(edges) for edges in training.examples.bins.edges] == [6, 31]
    split_masks = [column > edge for column in columns[:2] for edge in range(31)] + [
        columns[2] == code for code in (1, 2, 3)
    ]
    bootstrap_weights = [
        bootstrap(row_seeds.view(np.uint64), 0, tree_index) for tree_index in range(3)
    ]
    np.testing.assert_allclose(
        [*np.cov(bootstrap_weights), np.mean(bootstrap_weights, axis=1)],
        [*np.eye(3), np.ones(3)],
        atol=0.08,
    )
    for tree, weights in zip(
        Forest.grow(training, SHALLOW_FOREST_SETTINGS).ensemble.trees,
        bootstrap_weights,
        strict=True,
    ):
        in_bag = weights > 0
        expected = _brute_force_tree_predictions(
            np.array(split_masks)[:, in_bag], labels[in_bag] / 2**20, weights[in_bag], 3
        )
        np.testing.assert_allclose(
            tree["value"][route_rows(tree, np.array(columns), 3)][in_bag], expected
        )


def test_backtest_streams_large_quarters(spark, streamed):
    rows = [*[make_pick(2)] * 50, *[make_pick(8, datetime(2020, 5, 1))] * 3]
    expected_error = pytest.approx(np.log(4) ** 2)
    result_df = experiments.backtest(
        valid_picks(create_df(spark, rows)), SHALLOW_FOREST_SETTINGS
    )
    assert values(result_df) == [
        (date(2020, 4, 1), 50, 3, expected_error, expected_error, expected_error)
    ]


@pytest.mark.parametrize("depth", [0, 3, 10, 13])
def test_batch_routing_matches_per_row_traversal(depth):
    rng = np.random.default_rng(depth)
    bins = FeatureBins([list(range(31)), []], [300])
    rows = np.array(
        [rng.integers(size, size=1_001) for size in np.diff(bins.starts)], np.uint16
    )
    tree, frontier_size = leaves(np.zeros(1)), 1
    for level in range(depth):
        splits = np.zeros(frontier_size, SPLIT_DTYPE)
        splits["bin"] = rng.choice([*range(1, 32), 34, 333], frontier_size)
        splits["gain"] = (rng.random(frontier_size) < 0.8) | (level < 2)
        tree = extended(tree, splits, bins)
        frontier_size = 2 * np.count_nonzero(splits["gain"])
    np.testing.assert_array_equal(
        BatchRouter(rows, bins).nodes(TreePaths(tree, bins, depth)),
        route_rows(tree, rows, depth),
    )


def test_merging_rows_with_equal_bins_does_not_change_trees(
    picks, streamed, monkeypatch
):
    training = TrainingSet.prepare(picks, Encoder.fit(picks, ["to_pick", "box_type"]))
    batches = training.examples.table.toArrow().to_batches()
    assert (
        max(map(len, unpack_blocks(binned._merge_equal_bins(3, 0, batches)))) <= 7 * 4
    )
    trees_with_merging = Forest.grow(training, SHALLOW_FOREST_SETTINGS).ensemble.trees
    monkeypatch.setattr(binned, "_MAX_SUMS_PER_ROW", 0)
    assert list(
        map(bytes, Forest.grow(training, SHALLOW_FOREST_SETTINGS).ensemble.trees)
    ) == list(map(bytes, trees_with_merging))


@pytest.mark.parametrize("nodes", [0, 1, 200])
def test_histogram_compression_is_lossless_and_reduces_size(nodes):
    rng = np.random.default_rng(nodes)
    weights = rng.poisson(1, (nodes, 333)) * rng.integers(50, size=(nodes, 333))
    histograms = (
        weights + 1j * weights * rng.integers(-(2**20), 2**20, weights.shape) / 2**20
    )
    histograms[:, 0] = 2**33 - 1j * (2**32 + 2**-20)
    compressed = binned._compress_histograms(histograms)
    np.testing.assert_array_equal(
        binned._decompress_histograms(compressed), histograms, strict=True
    )
    assert len(compressed) < 50 + histograms.nbytes / 4


def test_truncated_deep_trees_match_shallow_trees(picks, streamed):
    training = TrainingSet.prepare(picks, Encoder.fit(picks, FEATURE_COLUMNS))
    forest_settings = ForestSettings(trees=3, max_depth=2, feature_share=0.5)
    truncated_forest, _ = Forest.grow_each_depth(training, forest_settings, [2, 4])
    assert list(map(bytes, truncated_forest.ensemble.trees)) == list(
        map(bytes, Forest.grow(training, forest_settings).ensemble.trees)
    )


@pytest.mark.parametrize(("numbers", "words"), [(0, 0), (12, 1), (13, 2)])
def test_duplicates_are_counted_with_bit_packed_bins(
    spark, monkeypatch, numbers, words
):
    monkeypatch.setattr(binned, "stage", stage_spy := Mock(wraps=binned.stage))
    bin_exprs = (f"tinyint(31 - id * {i + 1} % 32) AS bin_{i}" for i in range(numbers))
    df = spark.range(200).selectExpr(
        *bin_exprs, "int(id % 2 * 900) AS code", "int(id % 3 - 1) AS label"
    )
    assert sorted(values(binned._count_duplicates(df, numbers))) == sorted(
        values(df.groupBy(df.columns).count())
    )
    assert len(stage_spy.call_args.args[0].columns) == words + 3


def test_bin_edge_computation_stages_no_string_columns(spark, monkeypatch):
    monkeypatch.setattr(binned, "stage", stage_spy := Mock(wraps=binned.stage))
    df = spark.range(6).selectExpr(
        "nullif(id % 3, 0) AS a", "if(id = 0, double('inf'), id % 2 * 4) AS b"
    )
    assert binned._compute_bin_edges(df, ["b", "a"], 6) == [[2.0], [0.5, 1.5]]
    assert "string" not in dict(stage_spy.call_args.args[0].dtypes).values()


def test_merged_row_count_is_bounded_by_distinct_bin_combinations(spark, picks):
    with settings(
        spark,
        {
            TASK_ROWS_SETTING: "400",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        },
    ):
        training = TrainingSet.prepare(
            picks.union(picks), Encoder.fit(picks, ["to_pick", "box_type"])
        )
    merged_blocks = unpack_blocks(
        binned._merge_equal_bins(3, 0, training.examples.table.toArrow().to_batches())
    )
    num_partition_boundaries = max(2, spark.sparkContext.defaultParallelism) - 1
    assert sum(map(len, merged_blocks)) <= 7 * 4 + num_partition_boundaries


def test_duplicate_rows_are_spread_across_partitions(spark):
    duplicates_df = spark.range(1_000).selectExpr(
        "3Y AS bin", "1 AS code", "0 AS label", "id AS _copy"
    )
    partition_sizes = values(
        binned._colocate_equal_bins(duplicates_df, 1, 4)
        .groupBy(F.spark_partition_id())
        .count(),
        "count",
    )
    assert sum(partition_sizes) == 1_000 and max(partition_sizes) < 400
