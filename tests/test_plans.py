"""Tests for physical plan properties that matter only at scale and are not visible in query results."""

import pytest

from cartclock.jobs.ingest import ingest_exports
from cartclock.plans import evaluation, exploration, features, loading, profiles
from tests.samples import HEADER, export_line, make_pick, write_lines


@pytest.fixture
def plan(spark, small_data, capsys):
    def explain(query):
        query(spark, small_data).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "query",
    [
        evaluation.score_report,
        exploration.describe_duration,
        exploration.histogram_by_width,
        exploration.trim_outbursts,
        features.train_only_features,
        profiles.rank_correlations,
        profiles.seeded_sample,
    ],
)
def test_plan_avoids_python_udfs_cross_joins_and_unbounded_aggregation_buffers(
    plan, as_if_huge, query
):
    plan_text = plan(query)
    for forbidden in (
        "Python",
        "CartesianProduct",
        "NestedLoopJoin",
        "percentile(",
        "collect_list",
        "collect_set",
    ):
        assert forbidden not in plan_text


def test_scan_prunes_unused_columns(plan):
    assert (
        "struct<box_type:string,pick_start_date:timestamp_ntz,pick_end_date:timestamp_ntz>"
        in plan(exploration.median_by_box_type)
    )


def test_loading_one_year_uses_partition_pruning(plan):
    (partition_filters,) = [
        line
        for line in plan(loading.load_study_year).splitlines()
        if line.startswith("PartitionFilters")
    ]
    assert "= 2020" in partition_filters and "kept" in partition_filters


def test_timestamps_are_parsed_once_when_used_in_filter(plan):
    plan_text = plan(loading.clean_picks)
    assert sum("RLIKE" in line for line in plan_text.splitlines()) == 1
    assert (
        "lambdafunction" not in plan_text
    ), "a lambda would keep the parser out of the generated code"


def test_top_n_applies_partial_limit_before_shuffle(plan):
    assert "20, Partial" in plan(exploration.slowest_picks)


def test_picks_are_not_shuffled_when_counts_can_be_broadcast(plan):
    assert "hashpartitioning" not in plan(features.feature_table)


def test_counts_too_large_to_broadcast_use_salted_join(plan, as_if_huge):
    plan_text = plan(features.feature_table)
    assert "SortMergeJoin" in plan_text and "_salt" in plan_text


@pytest.fixture
def passes_over(spark):
    """Return a function that counts an action's scans of a directory using Hadoop's bytesRead statistic."""
    statistics = spark._jvm.org.apache.hadoop.fs.FileSystem.getGlobalStorageStatistics()

    def count_scans(directory, action):
        bytes_before = statistics.get("file").getLong("bytesRead")
        action()
        bytes_read = statistics.get("file").getLong("bytesRead") - bytes_before
        return round(
            bytes_read / sum(path.stat().st_size for path in directory.iterdir())
        )

    return count_scans


def test_ingest_scans_raw_files_once(spark, tmp_path, passes_over):
    write_lines(
        tmp_path / "in" / "a.csv", [HEADER, *[export_line(make_pick())] * 30_000]
    )
    assert (
        passes_over(
            tmp_path / "in",
            lambda: ingest_exports(spark, str(tmp_path / "in"), str(tmp_path / "out")),
        )
        == 1
    )
