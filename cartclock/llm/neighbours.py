"""Approximate nearest neighbour search by inner product, using a forest of random-projection trees.

The trees are built from a bounded sample, and every vector is then assigned to one leaf per tree. A query
selects leaves from the forest's priority queue and is routed only to the tiles that contain them, where
their vectors are scored exactly. The number of leaves to probe is calibrated by measuring recall against
brute-force search.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartclock.llm.batches import lengths_to_offsets, offsets_to_segment_ids
from cartclock.llm.projection_trees import ProjectionForest
from cartclock.llm.samples import bounded_sample, lot
from cartclock.llm.vectors import (
    TopKAccumulator,
    as_matrix,
    deduplicate_vectors,
    rank_hits,
    search_tiles,
    squared_norm,
)
from cartclock.operators.frames import ensure_min_partitions
from cartclock.sources.tables import create_small_df
from cartclock.workspace import stage

_MIN_SAMPLE_ROWS_PER_LEAF = 4
_QUERY_BATCH_SIZE = 256


@dataclass(frozen=True)
class ForestSettings:
    """Index construction and search parameters."""

    trees: int = 4
    leaf_rows: int = 64
    """Target number of vectors per leaf. This sets the tree depth, subject to the sample size."""
    sample_rows: int = 32_768
    """Maximum number of vectors sampled to build the trees."""
    recall: float = 0.97
    """Target recall: the fraction of true neighbours that the search should find."""
    calibration_queries: int = 256
    """Maximum number of queries used to measure recall against all vectors."""
    tile_rows: int = 65_536
    queries_per_task: int = 2_048
    seed: int = 0


@dataclass(frozen=True)
class ForestIndex:
    """A projection forest, its indexed ``rows`` (``vec_id``, ``embedding``, ``leaves``), and the size of each leaf."""

    forest: ProjectionForest
    rows: DataFrame
    leaf_sizes: np.ndarray
    settings: ForestSettings

    @classmethod
    def build(
        cls, vectors_df: DataFrame, settings: ForestSettings = ForestSettings()
    ) -> "ForestIndex":
        """Index every valid row of ``vectors_df`` (``vec_id``, ``embedding``); extra columns are ignored.

        A row is invalid if its id or its vector is null, or the vector is zero or has a null or non-finite
        component. Ids are deduplicated by ``deduplicate_vectors``. Shorter vectors are zero-padded.
        """
        valid_df = deduplicate_vectors(vectors_df, _is_valid_vector())
        num_vectors, dim, max_squared_norm = valid_df.agg(
            F.count("*"), F.max(F.size("embedding")), F.max(squared_norm())
        ).first()
        sample = bounded_sample(
            valid_df, settings.sample_rows, lot(settings.seed, "vec_id")
        ).toArrow()
        leaves_per_tree = min(
            num_vectors / settings.leaf_rows,
            sample.num_rows / _MIN_SAMPLE_ROWS_PER_LEAF,
        )
        sample_vectors = as_matrix(sample["embedding"], dim or 1)
        depth = round(math.log2(max(1, leaves_per_tree)))
        forest = ProjectionForest.grow(
            sample_vectors,
            math.sqrt(max_squared_norm or 1),
            settings.trees,
            depth,
            settings.seed,
        )

        @F.arrow_udf("array<long>")
        def assign_leaves(embeddings: pa.Array) -> pa.Array:
            leaves = forest.leaves_of(as_matrix(embeddings, forest.width))
            return pa.ListArray.from_arrays(
                np.arange(len(leaves) + 1) * forest.trees, leaves.ravel()
            )

        indexed_df = stage(valid_df.withColumn("leaves", assign_leaves("embedding")))
        leaf_counts = (
            indexed_df.select(F.explode("leaves").alias("leaf"))
            .groupBy("leaf")
            .count()
            .toArrow()
        )
        leaf_sizes = np.bincount(
            leaf_counts["leaf"].to_numpy(),
            leaf_counts["count"].to_numpy(),
            forest.leaf_count,
        )
        return cls(forest, indexed_df, leaf_sizes.astype(np.int64), settings)

    def search(
        self, queries_df: DataFrame, k: int, num_probes: int | None = None
    ) -> DataFrame:
        """Return the ``k`` nearest vectors found for each valid query: ``query_id``, ``rank``, ``vec_id``, ``score``.

        The score is the exact inner product in double precision. Ties are broken by the smaller id, and a query
        never matches its own id. If there are fewer than ``k`` other vectors, all are returned. Each query probes
        ``num_probes`` leaves, which by default is calibrated to reach ``settings.recall``.
        """
        forest, settings = self.forest, self.settings
        valid_queries_df = deduplicate_vectors(queries_df, _is_valid_vector())
        num_probes = (
            self._calibrate(valid_queries_df, k) if num_probes is None else num_probes
        )
        first_tiles, tile_counts = _assign_leaves_to_tiles(
            self.leaf_sizes, settings.tile_rows
        )

        tile_layout = zip(
            range(forest.leaf_count), first_tiles.tolist(), tile_counts.tolist()
        )
        leaf_tiles_df = create_small_df(
            valid_queries_df.sparkSession,
            tile_layout,
            "leaf long, first_tile long, tiles long",
        )
        leaf_vectors_df = self.rows.select(
            "vec_id", "embedding", F.explode("leaves").alias("leaf")
        )
        tile_id = F.col("first_tile") + F.pmod(F.xxhash64("vec_id"), "tiles")
        tiled_vectors_df = leaf_vectors_df.join(
            F.broadcast(leaf_tiles_df), "leaf"
        ).select("vec_id", "embedding", "leaf", tile_id.alias("tile"))

        routed_queries_df = stage(
            self._route(valid_queries_df, k, num_probes, first_tiles, tile_counts)
        )
        hits_df = search_tiles(
            routed_queries_df,
            tiled_vectors_df,
            lambda *tables: _rerank(*tables, forest.width, k),
            "double",
            settings.queries_per_task,
        )
        return rank_hits(hits_df.distinct(), k)

    def _calibrate(self, queries_df: DataFrame, k: int) -> int:
        """Return the number of leaves to probe for a sample of the queries to reach the target recall."""
        forest, settings = self.forest, self.settings
        sample = bounded_sample(
            queries_df, settings.calibration_queries, lot(settings.seed + 1, "vec_id")
        ).toArrow()
        query_ids = sample["vec_id"].to_numpy()
        query_vectors = as_matrix(sample["embedding"], forest.width)

        def search_brute_force(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                vectors = as_matrix(batch["embedding"], forest.width)
                top_k = TopKAccumulator(
                    query_ids, query_vectors, batch["vec_id"].to_numpy(), vectors, k
                )
                offsets = np.minimum(
                    2 ** np.arange(len(vectors).bit_length() + 1) - 1, len(vectors)
                )
                for block in range(len(offsets) - 1):
                    top_k.scan(
                        np.arange(len(query_ids)),
                        np.full(len(query_ids), block),
                        offsets,
                    )
                yield from top_k.hits().to_batches()

        ground_truth_df = rank_hits(
            self.rows.mapInArrow(
                search_brute_force, "query_id long, vec_id long, score double"
            ),
            k,
        )
        true_neighbours = (
            self.rows.join(F.broadcast(ground_truth_df), "vec_id")
            .select("query_id", "leaves")
            .toArrow()
        )
        neighbour_query_ids = true_neighbours["query_id"].to_numpy()
        neighbour_leaves = as_matrix(true_neighbours["leaves"], forest.trees, np.int64)
        required_probes = []
        for query_id, query_vector in zip(query_ids, query_vectors):
            leaf_ranks = np.argsort(
                np.fromiter(forest.nearest_leaves(query_vector), np.int64)
            )
            required_probes += (
                leaf_ranks[neighbour_leaves[neighbour_query_ids == query_id]].min(
                    axis=1
                )
                + 1
            ).tolist()
        return int(
            np.quantile(required_probes or [1], settings.recall, method="higher")
        )

    def _route(
        self,
        queries_df: DataFrame,
        k: int,
        num_probes: int,
        first_tiles: np.ndarray,
        tile_counts: np.ndarray,
    ) -> DataFrame:
        """Return one row per query and probed ``tile``, with the ``leaves`` to scan in that tile in priority order."""
        forest = self.forest
        leaf_sizes = self.leaf_sizes.tolist()
        # Each vector appears in one leaf per tree, so this many entries guarantee k distinct vectors besides the query.
        min_entries = (k + 1) * forest.trees

        def iter_tile_probes(
            query_vector: np.ndarray,
        ) -> Iterator[tuple[int, np.ndarray]]:
            probed_leaves, num_entries = [], 0
            for leaf in forest.nearest_leaves(query_vector):
                probed_leaves.append(leaf)
                num_entries += leaf_sizes[leaf]
                if len(probed_leaves) >= num_probes and num_entries >= min_entries:
                    break
            leaves = np.array(probed_leaves)[
                np.argsort(first_tiles[probed_leaves], kind="stable")
            ]
            for tile_leaves in np.split(
                leaves, np.flatnonzero(np.diff(first_tiles[leaves])) + 1
            ):
                for tile_offset in range(tile_counts[tile_leaves[0]]):
                    yield first_tiles[tile_leaves[0]] + tile_offset, tile_leaves

        def route_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, batch.num_rows, _QUERY_BATCH_SIZE):
                    chunk = batch.slice(start, _QUERY_BATCH_SIZE)
                    query_vectors = enumerate(
                        as_matrix(chunk["embedding"], forest.width)
                    )
                    rows, tiles, leaves = zip(
                        *(
                            (row, *probe)
                            for row, vector in query_vectors
                            for probe in iter_tile_probes(vector)
                        )
                    )
                    replicated = chunk.take(pa.array(rows))
                    yield replicated.append_column(
                        "tile", pa.array(tiles)
                    ).append_column("leaves", pa.array(leaves))

        schema = f"{queries_df.schema.toDDL()}, tile long, leaves array<long>"
        return ensure_min_partitions(queries_df).mapInArrow(route_batches, schema)


def _is_valid_vector() -> Column:
    return F.nullif(squared_norm(), F.lit(0.0)) < math.inf


def _assign_leaves_to_tiles(
    leaf_sizes: np.ndarray, rows_per_tile: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each leaf's first tile and tile count. Adjacent leaves are packed together; an oversized leaf spans several tiles."""
    first_tiles = np.empty_like(leaf_sizes)
    tile_counts = np.maximum(1, -(-leaf_sizes // rows_per_tile))
    current_tile = 0
    next_tile = 0
    remaining_capacity = -1
    for leaf, size in enumerate(leaf_sizes.tolist()):
        if size > remaining_capacity:
            current_tile = next_tile
            next_tile = next_tile + tile_counts[leaf]
            remaining_capacity = rows_per_tile
        first_tiles[leaf], remaining_capacity = current_tile, remaining_capacity - size
    return first_tiles, tile_counts


def _rerank(
    query_table: pa.Table, vector_table: pa.Table, dim: int, k: int
) -> pa.Table:
    """Score each query against its leaves in one tile, best leaves first so that its top-k threshold rises early."""
    vector_table = vector_table.sort_by("leaf")
    queries = as_matrix(query_table["embedding"], dim)
    vectors = as_matrix(vector_table["embedding"], dim)
    top_k = TopKAccumulator(
        query_table["vec_id"].to_numpy(),
        queries,
        vector_table["vec_id"].to_numpy(),
        vectors,
        k,
    )
    leaves = pc.list_flatten(query_table["leaves"]).to_numpy()
    leaf_offsets = np.searchsorted(
        vector_table["leaf"].to_numpy(), np.arange(leaves.max() + 2)
    )
    probe_offsets = lengths_to_offsets(
        pc.list_value_length(query_table["leaves"]).to_numpy()
    )
    query_indices = offsets_to_segment_ids(probe_offsets)
    scan_rounds = np.log2(
        np.arange(len(leaves)) - probe_offsets[query_indices] + 1
    ).astype(int)
    for scan_round in range(scan_rounds.max() + 1):
        top_k.scan(
            query_indices[scan_rounds == scan_round],
            leaves[scan_rounds == scan_round],
            leaf_offsets,
        )
    return top_k.hits()
