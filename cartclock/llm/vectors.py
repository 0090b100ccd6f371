"""Shared helpers for both inner-product searches: vector deduplication, tiled search and top-k accumulation."""

from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartclock.operators.ranking import top_n_per_group
from cartclock.operators.skew import join_lookup
from cartclock.workspace import stage

_ROW_BATCH_SIZE = 256
_MAX_PENDING_HITS = 500_000
# Far above the relative rounding error of a sum of a million products.
ROUNDING_TOLERANCE = 1e-9


def squared_norm(vector: Column | str = "embedding") -> Column:
    """Return a vector's squared L2 norm as a double, or null if the vector or any component is null."""
    return F.aggregate(
        vector, F.lit(0.0), lambda acc, x: acc + x.cast("double") * x.cast("double")
    )


def deduplicate_vectors(df: DataFrame, is_valid: Column) -> DataFrame:
    """Stage one valid ``embedding`` per non-null ``vec_id``, keeping the lexicographically greatest."""
    valid_df = df.filter(F.isnotnull("vec_id") & is_valid).select(
        F.col("vec_id").cast("long"), "embedding"
    )
    return stage(valid_df.groupBy("vec_id").agg(F.max("embedding").alias("embedding")))


def as_matrix(
    column: pa.Array | pa.ChunkedArray, width: int, dtype: type = np.float64
) -> np.ndarray:
    """Convert a list column to a matrix with ``width`` columns, zero-padding or truncating each list."""
    lengths = pc.list_value_length(column).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=width)), dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        column
    ).to_numpy()
    return matrix[:, :width]


def search_tiles(
    queries_df: DataFrame,
    candidates_df: DataFrame,
    search_fn: Callable[[pa.Table, pa.Table], pa.Table],
    score_type: str,
    queries_per_task: int,
) -> DataFrame:
    """Apply ``search_fn`` to the queries and candidates of each ``tile`` and return all hits.

    Hot tiles are salted and their candidates replicated, so each task gets at most about ``queries_per_task`` queries.
    """

    def search_if_nonempty(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        if queries.num_rows and candidates.num_rows:
            return search_fn(queries, candidates)
        arrow_score_type = pa.int64() if score_type == "long" else pa.float64()
        return pa.schema(
            {"query_id": pa.int64(), "vec_id": pa.int64(), "score": arrow_score_type}
        ).empty_table()

    salt_counts = stage(
        queries_df.groupBy("tile").agg(
            F.ceil(F.count("*") / queries_per_task).alias("turns")
        )
    )
    queries = join_lookup(queries_df, salt_counts, ["tile"], "inner").withColumn(
        "turn", F.pmod(F.xxhash64("vec_id"), "turns")
    )
    candidates = join_lookup(candidates_df, salt_counts, ["tile"], "inner").withColumn(
        "turn", F.explode(F.sequence(F.lit(0), F.col("turns") - 1))
    )
    cogrouped = (
        queries.drop("turns")
        .groupBy("tile", "turn")
        .cogroup(candidates.drop("turns").groupBy("tile", "turn"))
    )
    return cogrouped.applyInArrow(
        search_if_nonempty, f"query_id long, vec_id long, score {score_type}"
    )


def rank_hits(hits: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` hits per query with a 1-based ``rank``, breaking score ties by the smaller id."""
    top_hits = top_n_per_group(hits, ["query_id"], [F.desc("score"), "vec_id"], k)
    return top_hits.select("query_id", F.col("place").alias("rank"), "vec_id", "score")


class TopKAccumulator:
    """Tracks the top ``k`` distinct ids for each query in a tile, excluding self-matches.

    Matrix multiplication prefilters the candidates. Their scores are then recomputed from left to right in the
    vectors' dtype, so a pair gets exactly the same score in every tile.
    """

    def __init__(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        ids: np.ndarray,
        vectors: np.ndarray,
        k: int,
    ):
        self._query_ids = query_ids
        self._queries = queries
        self._ids = ids
        self._vectors = vectors
        self._k = k
        self._rough_queries = np.asarray(queries, np.float64)
        self._rough_vectors = np.asarray(vectors, np.float64)
        max_abs = np.maximum(
            self._rough_vectors.max(axis=0), -self._rough_vectors.min(axis=0)
        )
        self._slack = ROUNDING_TOLERANCE * (np.abs(self._rough_queries) @ max_abs)
        self._best = (
            np.empty(0, np.int64),
            np.empty(0, np.int64),
            np.empty(0, vectors.dtype),
        )
        self._pending: list[tuple[np.ndarray, np.ndarray]] = []
        self._pending_hits = 0
        self.floor = np.full(len(queries), -np.inf)
        """Per-query pruning threshold, just below the k-th best score. Lower scores cannot enter the top k."""

    def scan(
        self, query_idx: np.ndarray, block_ids: np.ndarray, offsets: np.ndarray
    ) -> None:
        """Score each query in ``query_idx`` against its candidate block, delimited by consecutive ``offsets``."""
        order = np.argsort(block_ids, kind="stable")
        unique_blocks, starts = np.unique(block_ids[order], return_index=True)
        for block, (start, stop) in zip(unique_blocks, pairwise([*starts, len(order)])):
            for batch_start in range(
                offsets[block], offsets[block + 1], _ROW_BATCH_SIZE
            ):
                self._offer(
                    query_idx[order[start:stop]],
                    batch_start,
                    min(batch_start + _ROW_BATCH_SIZE, offsets[block + 1]),
                )
        self._settle()

    def hits(self) -> pa.Table:
        """Return the top-k hits as a table of ``query_id``, ``vec_id`` and ``score``."""
        query_idx, vector_idx, scores = self._best
        return pa.table(
            {
                "query_id": self._query_ids[query_idx],
                "vec_id": self._ids[vector_idx],
                "score": scores,
            }
        )

    def _offer(self, query_idx: np.ndarray, start: int, stop: int) -> None:
        approx_scores = (
            self._rough_queries[query_idx] @ self._rough_vectors[start:stop].T
        )
        query_pos, vector_pos = np.nonzero(approx_scores >= self.floor[query_idx, None])
        self._pending.append((query_idx[query_pos], start + vector_pos))
        self._pending_hits += len(vector_pos)
        if self._pending_hits > _MAX_PENDING_HITS:
            self._settle()

    def _settle(self) -> None:
        if not self._pending:
            return
        query_idx, vector_idx = map(np.concatenate, zip(*self._pending))
        self._pending, self._pending_hits = [], 0
        is_not_self = self._query_ids[query_idx] != self._ids[vector_idx]
        query_idx = query_idx[is_not_self]
        vector_idx = vector_idx[is_not_self]
        scores = np.zeros(len(vector_idx), self._vectors.dtype)
        for query_component, vector_component in zip(self._queries.T, self._vectors.T):
            scores += query_component[query_idx] * vector_component[vector_idx]

        query_idx, vector_idx, scores = map(
            np.concatenate, zip(self._best, (query_idx, vector_idx, scores))
        )
        order = np.lexsort((self._ids[vector_idx], -scores, query_idx))
        is_distinct = (np.diff(query_idx[order], prepend=-1) != 0) | (
            np.diff(self._ids[vector_idx[order]], prepend=0) != 0
        )
        order = order[is_distinct]
        rank = np.arange(len(order)) - np.searchsorted(
            query_idx[order], query_idx[order]
        )
        top_k = order[rank < self._k]
        kth = order[rank == self._k - 1]
        self._best = (query_idx[top_k], vector_idx[top_k], scores[top_k])
        self.floor[query_idx[kth]] = scores[kth] - self._slack[query_idx[kth]]
