"""Exact top-k search by block-max pruning (Mallia, Suel and Tonellotto, 2024).

A vector's components are its term weights. Candidates are hash-partitioned into shards, and each shard is split
into blocks of consecutive ids. A block's forward index is the matrix of its vectors, and it records each
term's maximum and minimum weight. These give an upper bound on its vectors' scores for a query. Each query
visits blocks in descending order of upper bound and stops at the first bound below its k-th best score.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartclock.llm.vectors import (
    TopKAccumulator,
    as_matrix,
    deduplicate_vectors,
    rank_hits,
    search_tiles,
    squared_norm,
)

# The inner product of two vectors with squared norms below this limit fits in 64 bits.
_MAX_SQUARED_NORM = 9.2e18


@dataclass(frozen=True)
class BlockMaxSettings:
    """Block, shard and query batch sizes. They don't affect the result."""

    block_rows: int = 32
    shard_rows: int = 32_768
    queries_per_task: int = 2_048


def quantize(embedding: Column | str, scale: float) -> Column:
    """Map each component x to floor(scale * x), or to null if that is not finite or overflows 64 bits."""

    def quantize_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return F.when(F.abs(scaled) < float(2**63), F.floor(scaled))

    return F.transform(embedding, quantize_component)


def exact_top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    settings: BlockMaxSettings = BlockMaxSettings(),
) -> DataFrame:
    """Return each query's top ``k`` candidates by inner product: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs have a ``vec_id`` and an integer ``embedding``; other columns are ignored. Ties go to the
    smaller id and self-matches are excluded. If there are fewer than ``k`` candidates, all are returned.

    A row is dropped if its id, its vector or a component is null, or if its norm is so large that
    scores could overflow. Ids are deduplicated by ``deduplicate_vectors``. Shorter vectors are zero-padded.
    """
    is_valid = squared_norm() < _MAX_SQUARED_NORM
    valid_candidates = deduplicate_vectors(candidates, is_valid)
    num_shards = max(1, math.ceil(valid_candidates.count() / settings.shard_rows))
    shard_ids = F.sequence(F.lit(0), F.lit(num_shards - 1).cast("long"))
    hits = search_tiles(
        deduplicate_vectors(queries, is_valid).withColumn("tile", F.explode(shard_ids)),
        valid_candidates.withColumn(
            "tile",
            F.pmod(
                F.xxhash64(F.floor(F.col("vec_id") / settings.block_rows)),
                F.lit(num_shards),
            ),
        ),
        lambda query_batch, shard: search_shard(
            query_batch, shard, k, settings.block_rows
        )[0],
        "long",
        settings.queries_per_task,
    )
    return rank_hits(hits, k)


def search_shard(
    query_batch: pa.Table, shard: pa.Table, k: int, block_rows: int
) -> tuple[pa.Table, float]:
    """Return each query's top-k hits within one shard, and the fraction of (query, block) pairs that were scored.

    Queries advance in lockstep, so that those visiting the same block share one matrix multiplication. The
    number of blocks that a query scans between checks against its k-th best score doubles each round.
    """
    shard = shard.sort_by("vec_id")
    dim = pc.max(pc.list_value_length(shard["embedding"])).as_py()
    queries = as_matrix(query_batch["embedding"], dim, np.int64)
    vectors = as_matrix(shard["embedding"], dim, np.int64)
    top_k = TopKAccumulator(
        query_batch["vec_id"].to_numpy(),
        queries,
        shard["vec_id"].to_numpy(),
        vectors,
        k,
    )

    offsets = np.append(np.arange(0, len(vectors), block_rows), len(vectors))
    maxima, minima = (
        ufunc.reduceat(vectors, offsets[:-1]).astype(float)
        for ufunc in (np.maximum, np.minimum)
    )
    upper_bounds = queries.clip(min=0) @ maxima.T + queries.clip(max=0) @ minima.T
    block_order = np.argsort(-upper_bounds, axis=1)
    upper_bounds = np.take_along_axis(upper_bounds, block_order, axis=1)

    blocks_visited = pairs_scored = 0
    while (
        needs_scan := upper_bounds[:, blocks_visited : 2 * blocks_visited + 1]
        >= top_k.floor[:, None]
    ).any():
        query_indices, rank_offsets = np.nonzero(needs_scan)
        top_k.scan(
            query_indices,
            block_order[query_indices, blocks_visited + rank_offsets],
            offsets,
        )
        blocks_visited = 2 * blocks_visited + 1
        pairs_scored = pairs_scored + len(query_indices)
    return top_k.hits(), pairs_scored / upper_bounds.size
