"""Histogram-based regression trees, trained out of core on a materialized table of binned rows.

The algorithm follows MLlib: 32 bins per numeric feature, a Poisson bootstrap of all rows, and squared-error splits.
Each tree level is one Spark job. Its tasks stream rows into per-node histograms, which are shuffled by tree, summed
and reduced to the best splits. Only the splits are collected to the driver. Histograms are built only for the smaller
child of each split; the sibling's is derived by subtraction from the stored parent histogram.
"""

import math
import struct
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartclock.functions.numbers import isolate_codegen
from cartclock.models.blocks import as_block, pack_blocks, unpack_blocks
from cartclock.models.encoding import Encoder
from cartclock.models.trees import (
    NODE_DTYPE,
    SPLIT_DTYPE,
    FeatureBins,
    TreePaths,
    BatchRouter,
    TreeParams,
    find_best_splits,
    bootstrap,
    extended,
    leaves,
    prune_tree,
    update_histograms,
    derive_child_histograms,
)
from cartclock.operators.frames import repeat_rows, union_all
from cartclock.operators.ranking import with_running_totals
from cartclock.session import get_max_task_rows
from cartclock.sources.tables import create_small_df
from cartclock.workspace import materialize, stage

OUTPUT = "_output"

_BIN_BITS = 5
_MAX_BINS = 2**_BIN_BITS
# Labels are quantized to multiples of this, so that their sums are exact and independent of row order.
_LABEL_UNIT = 2.0**-20
_HISTOGRAM_BYTES_PER_TASK = 1 << 26
# Tasks stream their rows, so each takes this multiple of ``get_max_task_rows``. Fewer tasks shuffle fewer histograms.
_STREAMING_FACTOR = 8
# Merged rows store one sum per tree. A block is merged only if that needs at most this many sums per original row.
_MAX_SUMS_PER_ROW = 8
# Partial histograms have empty splits. A completed level holds its splits and the histograms of the split nodes.
_LEVEL_SCHEMA = "tree long, splits binary, sums binary"
# Header of compressed histograms: the number of nodes, of bins per node, and of non-empty bins.
_SIZES = "<3q"


@dataclass(frozen=True)
class BinnedRows:
    """A packed table of each example's bins, followed by its ``label`` and ``lot``, its bootstrap sampling hash."""

    table: DataFrame
    bins: FeatureBins

    @classmethod
    def of(
        cls, encoded_df: DataFrame, encoder: Encoder, label: Column, rows: int
    ) -> "BinnedRows":
        """Bin an encoded table of ``rows`` rows. Sampling hashes are content-based and differ between duplicates."""
        bins = FeatureBins(
            _compute_bin_edges(encoded_df, encoder.numbers, rows),
            [vocab.size for vocab in encoder.categories.values()],
        )
        binned_df = encoded_df.select(
            *_bin_columns(encoder, bins),
            F.rint(label / _LABEL_UNIT).cast("int").alias("label"),
        )
        counts_df = _count_duplicates(binned_df, len(bins.edges))
        numbered_df = counts_df.withColumn("_copy", F.lit(-1)).union(
            repeat_rows(counts_df, F.col("_copies") - 1, "_copy")
        )
        row_hash = F.xxhash64(*binned_df.columns, "_copy").alias("lot")
        num_partitions = max(
            2,
            math.ceil(
                rows / get_max_task_rows(encoded_df.sparkSession) / _STREAMING_FACTOR
            ),
        )
        num_cores = encoded_df.sparkSession.sparkContext.defaultParallelism
        # Use a divisor or multiple of the core count so that no core is idle in a level's last wave of tasks.
        while num_cores % num_partitions and num_partitions % num_cores:
            num_partitions += 1
        colocated_df = _colocate_equal_bins(
            numbered_df.drop("_copies"), len(bins.edges), max(num_partitions, num_cores)
        )
        return cls(
            materialize(
                pack_blocks(colocated_df.select(*binned_df.columns, row_hash))
            ).coalesce(num_partitions),
            bins,
        )


@dataclass(frozen=True)
class BinnedTrees:
    """A tree ensemble stored as ``NODE_DTYPE`` arrays, with the bins its splits refer to and its maximum depth."""

    trees: list[np.ndarray]
    bins: FeatureBins
    depth: int

    @classmethod
    def grow(cls, examples: BinnedRows, count: int, rules: TreeParams) -> "BinnedTrees":
        """Grow ``count`` trees level by level, each on its own bootstrap sample of all examples."""
        spark = examples.table.sparkSession
        bins = examples.bins
        blocks_df = materialize(
            examples.table.mapInArrow(
                partial(_merge_equal_bins, count, rules.seed), examples.table.schema
            )
        )
        min_groups = math.ceil(
            spark.sparkContext.defaultParallelism / blocks_df.rdd.getNumPartitions()
        )
        trees = [leaves(np.zeros(1))] * count
        active_nodes = dict.fromkeys(range(count), np.zeros(1, np.intp))
        parent_dfs = []
        for depth in range(max(1, rules.max_depth)):
            growing = [
                (tree_id, trees[tree_id], nodes)
                for tree_id, nodes in active_nodes.items()
                if len(nodes)
            ]
            if not growing:
                break
            histogram_bytes = (
                sum(map(len, active_nodes.values()))
                * bins.starts[-1]
                * np.dtype(complex).itemsize
            )
            num_groups = min_groups * math.ceil(
                histogram_bytes / _HISTOGRAM_BYTES_PER_TASK / min_groups
            )
            tree_groups = filter(
                None, (growing[offset::num_groups] for offset in range(num_groups))
            )
            histogram_fns = (
                partial(_build_histograms, group, bins, rules, depth)
                for group in tree_groups
            )
            histograms = union_all(
                [
                    *(blocks_df.mapInArrow(fn, _LEVEL_SCHEMA) for fn in histogram_fns),
                    *parent_dfs,
                ]
            )
            by_tree = histograms.repartition("tree").sortWithinPartitions("tree")
            parent_dfs = [
                materialize(
                    by_tree.mapInArrow(
                        partial(_choose_splits, bins, rules, depth), _LEVEL_SCHEMA
                    )
                )
            ]
            for tree_id, split_bytes in (
                parent_dfs[0].select("tree", "splits").collect()
            ):
                splits = np.frombuffer(split_bytes, SPLIT_DTYPE)
                smaller_child = splits["lighter"][splits["gain"] > 0]
                active_nodes[tree_id] = (
                    len(trees[tree_id])
                    + 2 * np.arange(len(smaller_child))
                    + smaller_child
                )
                trees[tree_id] = extended(trees[tree_id], splits, bins)
        return cls(trees, bins, rules.max_depth)

    def __len__(self) -> int:
        return len(self.trees)

    def up_to(self, depth: int) -> "BinnedTrees":
        """Return the trees pruned to ``depth``, equivalent to training with that maximum depth."""
        return BinnedTrees(
            [prune_tree(tree, depth) for tree in self.trees], self.bins, depth
        )

    def add_output(self, rows: DataFrame, encoder: Encoder) -> DataFrame:
        """Add ``OUTPUT``, the mean of the trees' predictions, to a batch or streaming DataFrame."""
        bins = self.bins
        trees = [
            (tree["value"].copy(), TreePaths(tree, self.bins, self.depth))
            for tree in self.trees
        ]

        def predict_mean(*columns: pa.Array) -> pa.Array:
            router = BatchRouter(_as_matrix(columns, bins), bins)
            return pa.array(
                sum(values.take(router.nodes(paths)) for values, paths in trees)
                / len(trees)
            )

        return encoder.add_codes(rows).withColumn(
            OUTPUT, F.arrow_udf(predict_mean, "double")(*_bin_columns(encoder, bins))
        )

    def gains(self) -> np.ndarray:
        """Return feature importances: each feature's share of a tree's total gain, summed over the trees."""
        importances = np.zeros(self.bins.feature_count)
        features = self.bins.features()
        starts = self.bins.starts
        for splits in (tree[tree["gain"] > 0] for tree in self.trees):
            np.add.at(
                importances,
                features[starts[splits["column"]] + splits["low"]],
                splits["gain"] / splits["gain"].sum(),
            )
        return importances

    def save(self, spark: SparkSession, path: str) -> dict:
        """Write the trees under a path that is being published, and return the metadata that ``load`` needs."""
        serialized_trees = enumerate(tree.tobytes() for tree in self.trees)
        create_small_df(
            spark, serialized_trees, "tree long, nodes binary"
        ).write.parquet(f"{path}/trees")
        return {"bins": self.bins, "depth": self.depth}

    @classmethod
    def load(cls, spark: SparkSession, path: str, description: dict) -> "BinnedTrees":
        """Load trees written by ``save``."""
        trees = [
            np.frombuffer(nodes, NODE_DTYPE)
            for _, nodes in sorted(spark.read.parquet(f"{path}/trees").collect())
        ]
        return cls(trees, FeatureBins(*description["bins"]), description["depth"])


def fit_bins(rows: DataFrame, numbers: list[str], count: int) -> dict[str, Column]:
    """Fit bin edges on all ``count`` rows and return a bin index expression for each numeric column."""
    return dict(
        zip(
            numbers,
            _bin_columns(
                Encoder(numbers, {}),
                FeatureBins(_compute_bin_edges(rows, numbers, count), []),
            ),
        )
    )


def _count_duplicates(binned_df: DataFrame, numbers: int) -> DataFrame:
    """Return the distinct rows with their count in ``_copies``. The first ``numbers`` columns are numeric bins."""
    packed_df, unpack_cols = _bit_pack_bins(binned_df, numbers)
    counts_df = stage(
        packed_df.groupBy(*packed_df.columns).agg(F.count("*").alias("_copies"))
    )
    return counts_df.select(*unpack_cols, "_copies")


def _colocate_equal_bins(
    numbered_df: DataFrame, numbers: int, num_partitions: int
) -> DataFrame:
    """Repartition and sort so that rows with equal bins are adjacent. Once merged, they cost only one row per level.

    To avoid skew, a very common combination of bins is split across partitions by ``label`` and ``_copy``.
    """
    packed_df, unpack_cols = _bit_pack_bins(numbered_df, numbers)
    bins_hash = F.xxhash64(*packed_df.drop("label", "_copy").columns)
    return (
        packed_df.repartitionByRange(num_partitions, bins_hash, "label", "_copy")
        .sortWithinPartitions(bins_hash)
        .select(*unpack_cols)
    )


def _bit_pack_bins(
    binned_df: DataFrame, numbers: int
) -> tuple[DataFrame, list[Column | str]]:
    """Bit-pack the first ``numbers`` bin columns, and return the result with the expressions that unpack it.

    Spark uses eight bytes per column in a row, so packing bins into 64-bit words reduces shuffle and storage size.
    """
    bin_cols = binned_df.columns[:numbers]
    other_cols = binned_df.columns[numbers:]
    words, unpack_cols = [], []
    for word_idx, names in enumerate(batched(bin_cols, 63 // _BIN_BITS)):
        word, shifts = f"_word_{word_idx}", {
            name: i * _BIN_BITS for i, name in enumerate(names)
        }
        words.append(
            sum(
                F.shiftleft(F.col(name).cast("long"), shift)
                for name, shift in shifts.items()
            ).alias(word)
        )
        unpack_cols += [
            F.shiftright(word, shift)
            .bitwiseAND(2**_BIN_BITS - 1)
            .cast("tinyint")
            .alias(name)
            for name, shift in shifts.items()
        ]
    return binned_df.select(*words, *other_cols), [*unpack_cols, *other_cols]


def _compute_bin_edges(
    rows: DataFrame, numbers: Sequence[str], count: int
) -> list[list[float]]:
    """Return roughly equal-frequency bin edges per numeric column. Low-cardinality columns get one bin per value."""
    if not numbers:
        return []
    imputed = F.array(
        *(F.coalesce(F.col(name).cast("double"), F.lit(0.0)) for name in numbers)
    )
    values_df = rows.select(F.posexplode(imputed).alias("place", "value")).filter(
        F.abs("value") < math.inf
    )
    counts_df = stage(
        values_df.groupBy("place", "value").agg(F.count("*").alias("rows"))
    )
    cumulative_df = with_running_totals(
        counts_df, ["place"], ["value"], {"through": F.col("rows")}, size_as="values"
    )
    quantile_bin = F.floor((F.col("through") - F.col("rows") / 2) * _MAX_BINS / count)
    bins = cumulative_df.groupBy(
        "place",
        F.when(F.col("values") > _MAX_BINS, quantile_bin).otherwise(F.col("through")),
    )
    bounds = bins.agg(
        F.min("value").alias("low"), F.max("value").alias("high")
    ).collect()
    column_ranges = (
        sorted((row.low, row.high) for row in bounds if row.place == i)
        for i in range(len(numbers))
    )
    return [
        [_split_midpoint(lower, upper) for (_, lower), (upper, _) in pairwise(ranges)]
        for ranges in column_ranges
    ]


def _split_midpoint(lower: float, upper: float) -> float:
    midpoint = lower / 2 + upper / 2
    return midpoint if midpoint < upper else lower


def _bin_columns(encoder: Encoder, bins: FeatureBins) -> list[Column]:
    # Built as a SQL string because every Column operator is a JVM call and there would be hundreds.
    def binary_search_sql(value: str, edges: list[float], first_bin: int) -> str:
        if not edges:
            return f"{first_bin}Y"
        mid = len(edges) // 2
        lower = binary_search_sql(value, edges[:mid], first_bin)
        upper = binary_search_sql(value, edges[mid + 1 :], first_bin + mid + 1)
        # Null fails either comparison, so it takes the same branch as 0.
        if edges[mid] >= 0:
            return f"if({value} > {edges[mid]!r}D, {upper}, {lower})"
        return f"if({value} <= {edges[mid]!r}D, {lower}, {upper})"

    numeric_bins = (
        F.expr(isolate_codegen(binary_search_sql(f"`{name}`", edges, 0)))
        for name, edges in zip(encoder.numbers, bins.edges)
    )
    return [
        column.alias(f"_bin_{n}")
        for n, column in enumerate([*numeric_bins, *map(F.col, encoder.codes)])
    ]


def _as_matrix(columns: Sequence[pa.Array], bins: FeatureBins) -> np.ndarray:
    return np.array(
        [column.to_numpy() for column in columns],
        np.min_scalar_type(np.diff(bins.starts).max()),
    )


def _get_sampling_inputs(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's sampling hash and its histogram increment per draw (real: weight, imaginary: label)."""
    return (
        rows["lot"].to_numpy().view(np.uint64),
        1 + 1j * _LABEL_UNIT * rows["label"].to_numpy(),
    )


def _merge_equal_bins(
    trees: int, seed: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate adjacent rows with equal bins, which no split can separate, into per-tree bootstrap ``sums``."""
    for rows in unpack_blocks(batches):
        bins = rows.drop_columns(["label", "lot"])
        run_starts = np.flatnonzero(
            np.append(
                True,
                np.diff([column.to_numpy() for column in bins.columns]).any(axis=0),
            )
        )
        if len(run_starts) * trees > _MAX_SUMS_PER_ROW * len(rows):
            yield as_block(rows)
            continue
        row_hashes, increments = _get_sampling_inputs(rows)
        sums = np.column_stack(
            [
                np.add.reduceat(
                    increments * bootstrap(row_hashes, seed, tree_id), run_starts
                )
                for tree_id in range(trees)
            ]
        )
        sums_column = pa.FixedSizeListArray.from_arrays(
            sums.reshape(-1).view(float), 2 * trees
        )
        yield as_block(bins.take(run_starts).append_column("sums", sums_column))


def _make_bootstrap_sampler(
    block: pa.Table, seed: int
) -> Callable[[int, np.ndarray], tuple[np.ndarray, np.ndarray]]:
    """Return a function that maps a tree id and row indices to the sampled rows and their histogram increments."""
    if "sums" in block.column_names:
        sums = (
            block["sums"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .view(complex)
            .reshape(len(block), -1)
        )
        return lambda tree_id, rows: (rows, sums[rows, tree_id])
    row_hashes, increments = _get_sampling_inputs(block)

    def sample(tree_id: int, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        weights = bootstrap(row_hashes.take(rows), seed, tree_id)
        in_bag = np.flatnonzero(weights > 0)
        rows = rows.take(in_bag)
        return rows, increments.take(rows) * weights.take(in_bag)

    return sample


def _build_histograms(
    growing: list[tuple[int, np.ndarray, np.ndarray]],
    bins: FeatureBins,
    rules: TreeParams,
    depth: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Build one partition's partial histograms for the trees and nodes listed in ``growing``."""
    starts, tree_states = bins.starts, []
    for tree_id, tree, nodes in growing:
        node_to_slot = np.full(len(tree), -1, np.int32)
        node_to_slot[nodes] = np.arange(len(nodes))
        tree_states.append(
            (
                tree_id,
                TreePaths(tree, bins, depth),
                node_to_slot,
                np.zeros((len(nodes), starts[-1]), complex),
            )
        )
    for batch in unpack_blocks(batches):
        binned = _as_matrix(batch.columns[: len(starts) - 1], bins)
        router = BatchRouter(binned, bins)
        sample = _make_bootstrap_sampler(batch, rules.seed)
        row_major = binned.T.copy()
        for tree_id, paths, node_to_slot, histograms in tree_states:
            slots = node_to_slot.take(router.nodes(paths))
            rows, increments = sample(tree_id, np.flatnonzero(slots >= 0))
            update_histograms(
                histograms,
                starts,
                slots.take(rows),
                row_major.take(rows, axis=0).T,
                increments,
            )
    for tree_id, _, _, histograms in tree_states:
        yield pa.record_batch(
            {
                "tree": [tree_id],
                "splits": [b""],
                "sums": [_compress_histograms(histograms)],
            }
        )


def _compress_histograms(histograms: np.ndarray) -> bytes:
    """Losslessly compress the non-empty bins as byte-shuffled integers."""
    nonzero_mask = histograms != 0
    sums = histograms[nonzero_mask]
    int_sums = np.concatenate([sums.real, sums.imag / _LABEL_UNIT]).astype(np.int64)
    # Zigzag encoding moves the sign to the lowest bit, so the high bytes of small values are all zero.
    byte_planes = ((int_sums << 1) ^ (int_sums >> 63)).view(np.uint8).reshape(-1, 8).T
    payload = pa.compress(
        np.packbits(nonzero_mask).tobytes() + byte_planes.copy().tobytes(),
        "zstd",
        asbytes=True,
    )
    return struct.pack(_SIZES, *histograms.shape, len(sums)) + payload


def _decompress_histograms(encoded: bytes) -> np.ndarray:
    num_nodes, num_bins, count = struct.unpack_from(_SIZES, encoded)
    payload = encoded[struct.calcsize(_SIZES) :]
    mask_bytes = math.ceil(num_nodes * num_bins / 8)
    decompressed = np.frombuffer(
        pa.decompress(payload, mask_bytes + 16 * count, "zstd"), np.uint8
    )
    zigzag = decompressed[mask_bytes:].reshape(8, 2 * count).T.copy().view(np.int64)
    weights, labels = ((zigzag >> 1) ^ -(zigzag & 1)).reshape(2, count)
    histograms = np.zeros(num_nodes * num_bins, complex)
    histograms[np.flatnonzero(np.unpackbits(decompressed[:mask_bytes]).view(bool))] = (
        weights + 1j * _LABEL_UNIT * labels
    )
    return histograms.reshape(num_nodes, num_bins)


def _choose_splits(
    bins: FeatureBins, rules: TreeParams, depth: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    records = (
        [value.as_py() for value in row]
        for batch in batches
        for row in zip(*batch.columns)
    )
    for tree_id, tree_records in groupby(records, itemgetter(0)):
        histograms, parent_level = 0, None
        for _, parent_splits, sums in tree_records:
            decoded = _decompress_histograms(sums)
            if parent_splits:
                parent_level = decoded, np.frombuffer(parent_splits, SPLIT_DTYPE)
            else:
                histograms += decoded
        if parent_level:
            histograms = derive_child_histograms(histograms, *parent_level)
        splits = find_best_splits(
            histograms,
            bins,
            rules,
            np.random.default_rng([rules.seed % 2**64, tree_id, depth + 1]),
        )
        split_histograms = histograms[
            (splits["gain"] > 0) & (depth + 1 < rules.max_depth)
        ]
        yield pa.record_batch(
            {
                "tree": [tree_id],
                "splits": [splits.tobytes()],
                "sums": [_compress_histograms(split_histograms)],
            }
        )
