"""Tests for exact and approximate inner-product search against a brute-force reference."""

import math

import numpy as np
import pyarrow as pa
import pytest

from cartclock.llm import queries, queries_sql
from cartclock.llm.block_max import (
    BlockMaxSettings,
    exact_top_k,
    quantize,
    search_shard,
)
from cartclock.llm.neighbours import ForestIndex, ForestSettings
from cartclock.llm.projection_trees import ProjectionForest
from tests.comparing import assert_tables_equal
from tests.llm.corpus import (
    run_duckdb_query,
    table,
    create_embeddings_df,
    with_extra_columns,
)
from tests.samples import values

INVALID_VECTOR_ROWS = [
    (20, None),
    (21, [1.0, None]),
    (22, [math.nan, 1.0]),
    (23, [1.0, math.inf]),
    (None, [9.0, 9.0]),
]


def _brute_force_knn(matrix, query_ids, k):
    rows = []
    for query_id in query_ids:
        scores = (matrix * matrix[query_id]).cumsum(axis=1)[:, -1].tolist()
        top_k_ids = sorted(
            (n for n in range(len(matrix)) if n != query_id), key=lambda n: -scores[n]
        )[:k]
        rows += [
            (query_id, rank, n, scores[n]) for rank, n in enumerate(top_k_ids, start=1)
        ]
    return rows


def _validate_and_compute_recall(actual, matrix, query_ids, k):
    """Validate ranks, ordering and exact scores, and return recall@k."""
    actual, expected = sorted(values(actual)), _brute_force_knn(matrix, query_ids, k)
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert actual == sorted(actual, key=lambda row: (row[0], -row[3], row[2]))
    assert all(
        score == (matrix[query_id] * matrix[n]).cumsum()[-1] and query_id != n
        for query_id, _, n, score in actual
    )
    return len(
        {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    ) / len(expected)


def test_exact_neighbours_match_sql(spark, medium_data):
    expected = run_duckdb_query(queries_sql.EXACT_NEIGHBOURS, medium_data)
    assert_tables_equal(
        queries.exact_neighbours(spark, medium_data).toArrow().cast(expected.schema),
        expected,
    )


@pytest.mark.parametrize("largest", [2, 10**9], ids=["many ties", "beyond doubles"])
def test_exact_search_matches_brute_force_across_shards_and_query_batches(
    spark, largest
):
    matrix = np.random.default_rng(0).integers(-largest, largest + 1, (600, 4))
    matrix[::3] = matrix[0]
    embeddings_df = create_embeddings_df(spark, enumerate(matrix.tolist()), "long")
    config = BlockMaxSettings(block_rows=8, shard_rows=150, queries_per_task=30)
    result_df = exact_top_k(
        embeddings_df.filter("vec_id % 7 = 0"), embeddings_df, 10, config
    )
    assert sorted(values(result_df)) == _brute_force_knn(matrix, range(0, 600, 7), 10)


def test_prunes_blocks_with_low_upper_bounds():
    rng = np.random.default_rng(0)
    matrix = np.repeat(np.eye(50, dtype=int) * 60, 64, axis=0) + rng.integers(
        0, 3, (3_200, 50)
    )
    shard = pa.table({"vec_id": range(3_200), "embedding": matrix.tolist()})
    hits, scored_fraction = search_shard(
        shard.take(np.arange(0, 3_200, 100)), shard, 10, block_rows=16
    )
    expected = {
        (query_id, n, score)
        for query_id, _, n, score in _brute_force_knn(matrix, range(0, 3_200, 100), 10)
    }
    assert set(zip(*hits.to_pydict().values())) == expected and scored_fraction < 0.05


def test_exact_search_handles_edge_case_rows(spark):
    rows = [
        (1, [0.5, -0.001]),
        (1, [0.5, -0.001]),
        (2, [0.0, 0.0]),
        (3, [1.0]),
        (4, [1e300, 0.0]),
        (5, []),
        *INVALID_VECTOR_ROWS,
    ]
    quantized_df = create_embeddings_df(spark, rows).select(
        "vec_id", quantize("embedding", 64).alias("embedding")
    )
    quantized_df = with_extra_columns(quantized_df, "score", "rank", "tile")
    result_df = exact_top_k(
        quantized_df.filter("vec_id IN (1, 5, 20, 21, 22, 23)"), quantized_df, 20
    )
    expected = [
        (1, 1, 3, 2_048),
        (1, 2, 2, 0),
        (1, 3, 5, 0),
        (5, 1, 1, 0),
        (5, 2, 2, 0),
        (5, 3, 3, 0),
    ]
    assert sorted(values(result_df)) == expected
    assert exact_top_k(quantized_df, quantized_df.limit(0), 5).collect() == []
    assert exact_top_k(quantized_df.limit(0), quantized_df, 5).collect() == []


def test_approximate_search_meets_recall_target_on_sample_vectors(spark, medium_data):
    rows = sorted(table(medium_data, "embeddings"), key=lambda row: row["vec_id"])
    matrix = np.array([row["embedding"] for row in rows])
    assert (
        _validate_and_compute_recall(
            queries.approximate_neighbours(spark, medium_data),
            matrix,
            range(0, len(rows), 20),
            20,
        )
        >= 0.9
    )


def test_meets_recall_target_with_varying_norms_duplicates_and_small_sample(spark):
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(3_000, 16)) * rng.lognormal(0, 0.4, (3_000, 1))
    matrix[::3] = matrix[0]
    embeddings_df = create_embeddings_df(spark, enumerate(matrix.tolist()))
    config = ForestSettings(
        leaf_rows=16,
        sample_rows=600,
        calibration_queries=60,
        tile_rows=400,
        queries_per_task=100,
    )
    index = ForestIndex.build(embeddings_df, config)
    assert (
        index.leaf_sizes.sum() == 3_000 * config.trees
        and index.leaf_sizes.max() > config.tile_rows
    )
    assert (
        _validate_and_compute_recall(
            index.search(embeddings_df.filter("vec_id % 10 = 0"), 10),
            matrix,
            range(0, 3_000, 10),
            10,
        )
        >= 0.9
    )


def test_nearest_leaves_yields_query_leaves_first_and_covers_cluster_early():
    rng = np.random.default_rng(0)
    matrix = np.repeat(rng.normal(size=(64, 24)), 32, axis=0) + rng.normal(
        0, 0.1, (2_048, 24)
    )
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    forest = ProjectionForest.grow(matrix, 1.0, trees=4, depth=6, seed=0)
    probe_order = list(forest.nearest_leaves(matrix[0]))
    leaves = forest.leaves_of(matrix)
    assert (
        sorted(probe_order) == list(range(256))
        and probe_order[:4] == leaves[0].tolist()
    )
    assert np.isin(leaves[:32], probe_order[:12]).any(axis=1).all()


def test_approximate_search_handles_edge_case_rows(spark):
    rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [0.0, -0.0]),
        (4, [2.0]),
        (3, [2.0, 5.0]),
        (5, []),
        *INVALID_VECTOR_ROWS,
    ]
    embeddings_df = with_extra_columns(
        create_embeddings_df(spark, rows), "leaves", "score", "tile"
    )
    result_df = ForestIndex.build(embeddings_df).search(
        embeddings_df.filter("vec_id <> 3"), 20
    )
    assert sorted(values(result_df)) == [
        (1, 1, 3, 2),
        (1, 2, 4, 2),
        (4, 1, 3, 4),
        (4, 2, 1, 2),
    ]
    assert (
        ForestIndex.build(embeddings_df.limit(0)).search(embeddings_df, 5).collect()
        == []
    )
    assert (
        ForestIndex.build(embeddings_df).search(embeddings_df.limit(0), 5).collect()
        == []
    )
