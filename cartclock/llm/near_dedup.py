"""Near-duplicate clustering: circulant MinHash LSH generates candidate pairs, and exact Jaccard similarity verifies them.

Buckets are neither capped nor expanded into all pairs:

1. Documents with identical shingle sets are collapsed into one node.
2. In each bucket, every node is compared with one pivot, the node with the most collisions overall.
3. This connects most buckets. In the rest, nodes that share too few shingles with other components to
   reach the threshold are pruned, which removes texts that only have a passage in common.
4. The remaining nodes are compared across components in tiles of bounded size, which return only edges
   that merge components.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartclock.llm.batches import map_texts, broadcast_to_workers
from cartclock.llm.components import connected_components
from cartclock.llm.minhash import (
    CirculantMinHash,
    meets_jaccard_threshold,
    list_column_to_arrays,
    build_shingle_sets,
    find_similar_sets,
)
from cartclock.operators.skew import join_lookup
from cartclock.workspace import stage, stage_small_table

_ROW_KEY = ("doc_id", "text_hash")
_SKETCH_SCHEMA = "n_shingles long, fingerprint binary, buckets array<long>"
# Fixed per-node cost, measured in shingles, so that the number of nodes per tile is also bounded.
_NODE_OVERHEAD = 200


@dataclass(frozen=True)
class NearDedupSettings:
    """Similarity threshold and search parameters for near-duplicate detection."""

    shingle_words: int = 5
    percent: int = 80
    """Minimum Jaccard similarity of two documents' shingle sets, in percent, for them to be near duplicates."""
    bands: int = 32
    band_rows: int = 4
    """With 32 bands of 4 rows, a pair at exactly 80% similarity shares no bucket with probability 1 in 20 million."""
    block_shingles: int = 500_000
    """Approximate number of shingles in each of a tile's two blocks."""
    seed: int = 0


def find_near_duplicates(
    docs_df: DataFrame, settings: NearDedupSettings = NearDedupSettings()
) -> DataFrame:
    """Assign each row of ``docs_df`` (``doc_id``, ``text``) to a cluster of near duplicates.

    The output columns are ``doc_id``, ``text_hash``, ``n_shingles``, ``component_id`` (the smallest id in the
    row's connected component) and ``kept`` (whether that is the row's own id). See ``build_shingle_sets``
    for how texts are shingled.

    A text that is null or has no words matches nothing. Neither does a row with a null id; it is kept and
    its component is null. Rows that share an id are each clustered by their own text, so identical rows get
    the same result. Texts are never truncated, extra columns are ignored, and empty input produces no
    rows.
    """
    sketches_df = stage(_compute_sketches(docs_df, settings))
    representative = F.min(F.struct(*_ROW_KEY, "buckets")).alias("first")
    distinct_sets_df = (
        sketches_df.filter(F.isnotnull("fingerprint"))
        .groupBy("fingerprint")
        .agg(representative, F.count("*").alias("rows"))
    )
    nodes_df = stage(
        distinct_sets_df.select(
            F.monotonically_increasing_id().alias("node"),
            "fingerprint",
            "rows",
            "first.*",
        )
    )

    members_df = _find_shared_buckets(nodes_df)
    shingle_sets_df = stage(
        _recompute_shingle_sets(
            docs_df,
            nodes_df.join(members_df.select("node").distinct(), "node"),
            settings,
        )
    )
    pivot_node = F.max(F.struct("collisions", "node"))["node"].alias("pivot")
    pivots_df = stage_small_table(members_df.groupBy("bucket", "size").agg(pivot_node))
    non_pivots_df = join_lookup(
        members_df.drop("size"), pivots_df, ["bucket"], "inner", "size"
    ).filter(F.col("node") != F.col("pivot"))
    components_df = connected_components(
        stage_small_table(
            _find_pivot_edges(non_pivots_df, shingle_sets_df, settings.percent)
        )
    )
    cross_edges_df = stage_small_table(
        _find_cross_component_edges(
            non_pivots_df, components_df, shingle_sets_df, settings
        )
    )
    if not cross_edges_df.isEmpty():
        components_df = connected_components(
            cross_edges_df.unionByName(components_df.toDF("a", "b"))
        )

    labelled_df = join_lookup(
        sketches_df,
        _assign_component_ids(nodes_df, components_df),
        ["fingerprint"],
        "left",
        "rows",
    )
    component_id = F.coalesce("component_id", "doc_id")
    is_canonical = component_id.eqNullSafe(F.col("doc_id"))
    return labelled_df.select(
        *_ROW_KEY,
        "n_shingles",
        component_id.alias("component_id"),
        is_canonical.alias("kept"),
    )


def drop_near_duplicates(
    docs_df: DataFrame, settings: NearDedupSettings = NearDedupSettings()
) -> DataFrame:
    """Return the rows of ``docs_df`` that ``find_near_duplicates`` marks as ``kept``, with all their columns."""
    duplicates_df = stage_small_table(
        find_near_duplicates(docs_df, settings)
        .filter(~F.col("kept"))
        .groupBy(*_ROW_KEY)
        .count()
    )
    keyed_df = docs_df.select(F.struct("*").alias("row"), "doc_id", _text_hash())
    return join_lookup(keyed_df, duplicates_df, _ROW_KEY, "left_anti", "count").select(
        "row.*"
    )


def _text_hash() -> Column:
    return F.xxhash64("text").alias("text_hash")


def _compute_sketches(docs_df: DataFrame, settings: NearDedupSettings) -> DataFrame:
    """Return each row's shingle count, LSH buckets and set fingerprint (null if it has no id or no shingles)."""
    hasher = broadcast_to_workers(
        docs_df.sparkSession,
        CirculantMinHash(settings.bands, settings.band_rows, settings.seed),
    )

    def sketch_batch(texts: pa.Array) -> pa.Array:
        shingle_sets = build_shingle_sets(texts, settings.shingle_words)
        fingerprints = [
            xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in shingle_sets
        ]
        columns = [
            [len(shingles) for shingles in shingle_sets],
            fingerprints,
            list(hasher.value.buckets(shingle_sets)),
        ]
        return pa.StructArray.from_arrays(
            columns, ["n_shingles", "fingerprint", "buckets"]
        )

    sketches_df = docs_df.select(
        "doc_id",
        _text_hash(),
        map_texts("text", sketch_batch, _SKETCH_SCHEMA).alias("sketch"),
    )
    is_matchable = F.isnotnull("doc_id") & (F.col("n_shingles") > 0)
    return sketches_df.select(*_ROW_KEY, "sketch.*").withColumn(
        "fingerprint", F.when(is_matchable, F.col("fingerprint"))
    )


def _find_shared_buckets(nodes_df: DataFrame) -> DataFrame:
    """Return each ``node`` of each ``bucket`` with ``size`` > 1, and the node's total ``collisions`` across buckets."""
    node_buckets_df = nodes_df.select("node", F.explode("buckets").alias("bucket"))
    shared_buckets_df = stage_small_table(
        node_buckets_df.groupBy("bucket")
        .agg(F.count("*").alias("size"))
        .filter(F.col("size") > 1)
    )
    members_df = join_lookup(
        node_buckets_df, shared_buckets_df, ["bucket"], "inner", "size"
    )
    return stage(
        members_df.withColumn(
            "collisions", F.sum(F.col("size") - 1).over(Window.partitionBy("node"))
        )
    )


def _recompute_shingle_sets(
    docs_df: DataFrame, nodes_df: DataFrame, settings: NearDedupSettings
) -> DataFrame:
    """Recompute the shingle sets for ``nodes_df``, which is cheaper than storing them for the whole corpus."""
    node_keys_df = stage_small_table(nodes_df.select(*_ROW_KEY, "node", "rows"))
    texts_df = join_lookup(
        docs_df.select("doc_id", _text_hash(), "text"),
        node_keys_df,
        _ROW_KEY,
        "inner",
        "rows",
    )
    shingles = map_texts(
        "text",
        lambda batch: build_shingle_sets(batch, settings.shingle_words),
        "array<long>",
    )
    return texts_df.dropDuplicates(["node"]).select("node", shingles.alias("shingles"))


def _find_pivot_edges(
    non_pivots_df: DataFrame, shingle_sets_df: DataFrame, threshold_pct: int
) -> DataFrame:
    @F.arrow_udf("boolean")
    def is_similar(left_sets: pa.Array, right_sets: pa.Array) -> pa.Array:
        return pa.array(
            [
                meets_jaccard_threshold(*pair, threshold_pct)
                for pair in zip(
                    list_column_to_arrays(left_sets), list_column_to_arrays(right_sets)
                )
            ],
            pa.bool_(),
        )

    pairs_df = stage_small_table(non_pivots_df.select("node", "pivot").distinct())
    # Only the pivot join can be skewed: a pivot may pair with any number of nodes, but a node has at most one pivot per band.
    pair_shingles_df = join_lookup(
        pairs_df, shingle_sets_df.toDF("pivot", "pivot_shingles"), ["pivot"], "inner"
    ).join(shingle_sets_df, "node")
    return (
        pair_shingles_df.filter(is_similar("shingles", "pivot_shingles"))
        .select("node", "pivot")
        .toDF("a", "b")
    )


def _find_cross_component_edges(
    non_pivots_df: DataFrame,
    components_df: DataFrame,
    shingle_sets_df: DataFrame,
    settings: NearDedupSettings,
) -> DataFrame:
    """Find the edges that the pivot comparisons missed: those between two non-pivot nodes in the same bucket."""
    labelled_df = join_lookup(
        non_pivots_df.filter(F.col("size") > 2), components_df, ["node"]
    )
    labelled_df = labelled_df.select(
        "bucket",
        "node",
        "collisions",
        F.coalesce("component", "node").alias("component"),
    )
    bucket_flags_df = labelled_df.groupBy("bucket").agg(
        (F.min("component") != F.max("component")).alias("is_mixed")
    )
    unresolved_df = stage(
        join_lookup(
            labelled_df,
            stage_small_table(bucket_flags_df.filter("is_mixed").select("bucket")),
            ["bucket"],
            "left_semi",
        )
    )
    unresolved_sets_df = stage(
        join_lookup(
            shingle_sets_df,
            stage_small_table(unresolved_df.select("node", "component").distinct()),
            ["node"],
            "inner",
        )
    )
    candidates_df = stage_small_table(
        _filter_candidate_nodes(unresolved_sets_df, settings.percent)
    )
    tiles_df = _assign_tiles(
        join_lookup(unresolved_df, candidates_df, ["node"], "inner"),
        settings.block_shingles,
    )
    tile_shingles_df = join_lookup(
        stage(tiles_df), unresolved_sets_df.drop("component"), ["node"], "inner"
    )
    tile_groups = tile_shingles_df.groupBy("family", "low_block", "high_block")
    return tile_groups.applyInArrow(
        lambda tile: join_tile(tile, settings.percent), "a long, b long"
    )


def _filter_candidate_nodes(
    shingle_sets_df: DataFrame, threshold_pct: int
) -> DataFrame:
    """Return ``node`` and ``n_shingles`` for nodes that could have an edge to another component.

    This requires at least ``threshold_pct`` percent of the node's shingles to occur in other components.
    """
    node_shingles_df = shingle_sets_df.select(
        "node", "component", F.explode("shingles").alias("shingle")
    )
    shingle_stats_df = node_shingles_df.groupBy("shingle").agg(
        (F.min("component") != F.max("component")).alias("is_shared"),
        F.count("*").alias("holders"),
    )
    flagged_df = join_lookup(
        node_shingles_df,
        stage_small_table(shingle_stats_df.filter("is_shared")),
        ["shingle"],
        "left",
        "holders",
    )
    counts_df = flagged_df.groupBy("node").agg(
        F.count("*").alias("n_shingles"), F.count("is_shared").alias("shared")
    )
    return counts_df.filter(
        100 * F.col("shared") >= threshold_pct * F.col("n_shingles")
    ).drop("shared")


def _assign_tiles(members_df: DataFrame, shingles_per_block: int) -> DataFrame:
    """Assign nodes to tiles so that any two nodes in the same bucket but different components share a tile.

    Buckets are grouped by their dominant (largest) component, stored in ``family``. Within a group, nodes
    from minority components (``strays``) fill the first blocks and the dominant component's nodes (``own``)
    fill the rest. A tile pairs a minority block with any block, so the dominant component is never compared
    with itself.
    """
    component_sizes_df = members_df.groupBy("bucket", "component").agg(
        F.struct(F.count("*"), F.max("collisions")).alias("share")
    )
    dominant_component = F.max(F.struct("share", "component"))["component"].alias(
        "family"
    )
    mixed_buckets_df = (
        component_sizes_df.groupBy("bucket")
        .agg(dominant_component, F.count("*").alias("components"))
        .filter(F.col("components") > 1)
    )
    joined_df = join_lookup(
        members_df, stage_small_table(mixed_buckets_df), ["bucket"], "inner"
    )
    group_nodes_df = stage_small_table(
        joined_df.select("family", "node", "component", "n_shingles").distinct()
    )

    is_minority = F.col("component") != F.col("family")

    def count_blocks(condition: Column) -> Column:
        return F.ceil(
            F.sum(F.when(condition, F.col("n_shingles") + _NODE_OVERHEAD))
            / shingles_per_block
        )

    block_counts_df = group_nodes_df.groupBy("family").agg(
        count_blocks(is_minority).alias("strays"),
        count_blocks(~is_minority).alias("own"),
    )
    minority_blocks = F.col("strays")
    dominant_blocks = F.col("own")
    node_hash = F.xxhash64("node")
    block_id = F.when(is_minority, F.pmod(node_hash, minority_blocks)).otherwise(
        minority_blocks + F.pmod(node_hash, dominant_blocks)
    )
    paired_block_ids = F.sequence(
        F.lit(0),
        F.when(is_minority, minority_blocks + dominant_blocks).otherwise(
            minority_blocks
        )
        - 1,
    )
    assigned_df = join_lookup(
        group_nodes_df, stage_small_table(block_counts_df), ["family"], "inner"
    ).select(
        "family",
        "node",
        "component",
        block_id.alias("block"),
        F.explode(paired_block_ids).alias("partner"),
    )
    tile_key_cols = {
        "low_block": F.least("block", "partner"),
        "high_block": F.greatest("block", "partner"),
    }
    return assigned_df.withColumns(tile_key_cols).drop("partner")


def join_tile(tile: pa.Table, threshold_pct: int) -> pa.Table:
    """Compare a tile's two blocks and return one edge for each merge of two components.

    The edges chosen depend on row order, so rows are sorted first for determinism. After an executor is lost,
    some downstream tasks read a recomputed tile, whose edges must be consistent with the original ones.
    """
    tile = tile.sort_by("node")
    shingle_sets = list_column_to_arrays(tile["shingles"])
    labels = tile["component"].to_numpy().copy()
    block_ids = tile["block"].to_numpy()
    low_rows, high_rows = (
        np.flatnonzero(block_ids == tile[col_name][0].as_py())
        for col_name in ("low_block", "high_block")
    )
    edges = []
    if len(low_rows) and len(high_rows):
        matches = find_similar_sets(
            [shingle_sets[row] for row in low_rows],
            [shingle_sets[row] for row in high_rows],
            threshold_pct,
        )
        for row, match_indices in zip(low_rows, matches):
            matched_labels = labels[high_rows[match_indices]]
            labels_to_merge = np.unique(matched_labels[matched_labels != labels[row]])
            if len(labels_to_merge):
                edges += [(labels[row], label) for label in labels_to_merge]
                labels[np.isin(labels, labels_to_merge)] = labels[row]
    src, dst = np.array(edges, np.int64).reshape(-1, 2).T
    return pa.table({"a": src, "b": dst})


def _assign_component_ids(nodes_df: DataFrame, components_df: DataFrame) -> DataFrame:
    """Return ``fingerprint``, ``rows`` and ``component_id`` for the shingle sets with exact or near duplicates."""
    joined_df = join_lookup(
        nodes_df.select("node", "fingerprint", "rows", "doc_id"),
        components_df,
        ["node"],
    )
    clustered_df = joined_df.filter(F.isnotnull("component") | (F.col("rows") > 1))
    clustered_df = clustered_df.withColumn("component", F.coalesce("component", "node"))
    component_ids_df = clustered_df.groupBy("component").agg(
        F.min("doc_id").alias("component_id"), F.count("*").alias("nodes")
    )
    labelled_df = join_lookup(
        clustered_df,
        stage_small_table(component_ids_df),
        ["component"],
        "inner",
        "nodes",
    )
    return stage(labelled_df.select("fingerprint", "rows", "component_id"))
