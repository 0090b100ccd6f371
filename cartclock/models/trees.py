"""Task-level routines for one regression tree: route batches of binned rows, build histograms and find splits."""

import math
from typing import NamedTuple

import numpy as np

# Maps a random 16-bit value to a row's bootstrap count (Poisson, mean 1).
_POISSON_LOOKUP = np.searchsorted(
    np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)]),
    (np.arange(1 << 16) + 0.5) / (1 << 16),
).astype(np.uint8)

# A row goes to node ``left + 1`` if its bin in ``column`` is in [``low``, ``high``]. A leaf's ``left`` is its own index.
NODE_DTYPE = np.dtype(
    [
        ("column", "i4"),
        ("low", "i4"),
        ("high", "i4"),
        ("left", "i8"),
        ("value", "f8"),
        ("gain", "f8"),
    ]
)
SPLIT_DTYPE = np.dtype(
    [
        ("bin", "i8"),
        ("gain", "f8"),
        ("mean", "f8"),
        ("sides", "f8", 2),
        ("lighter", "i8"),
    ]
)

# The cost of bitmask routing doubles with every level. Beyond this depth, per-row traversal is cheaper.
_MAX_BITMASK_DEPTH = 10


class TreeParams(NamedTuple):
    """Tree hyperparameters and the random seed."""

    max_depth: int
    feature_share: float = 1.0
    min_leaf_rows: int = 1
    seed: int = 0


class FeatureBins(NamedTuple):
    """The bin edges of each numeric column, and the number of known values of each categorical column.

    A histogram concatenates the bins of all columns. Categorical columns have one bin per code; code 0 has no indicator.
    """

    edges: list[list[float]]
    categories: list[int]

    @property
    def starts(self) -> np.ndarray:
        """The offset of each column's bins in a histogram, followed by the total number of bins."""
        return np.cumsum(
            [
                0,
                *(len(edges) + 1 for edges in self.edges),
                *(size + 1 for size in self.categories),
            ]
        )

    @property
    def feature_count(self) -> int:
        """The number of numeric features and one-hot indicators."""
        return len(self.edges) + sum(self.categories)

    def features(self) -> np.ndarray:
        """Return the index of the feature tested by a split at each bin, or -1 for a column's first bin."""
        feature_indices = [
            np.full(len(edges), column) for column, edges in enumerate(self.edges)
        ]
        offsets = np.cumsum([len(self.edges), *self.categories])
        feature_indices += [
            offset + np.arange(size) for offset, size in zip(offsets, self.categories)
        ]
        return np.concatenate([np.append(-1, indices) for indices in feature_indices])


def leaves(values: np.ndarray, start_index: int = 0) -> np.ndarray:
    """Create leaf nodes with the given values, indexed from ``start_index``."""
    nodes = np.zeros(len(values), NODE_DTYPE)
    nodes["low"], nodes["left"], nodes["value"] = (
        1,
        start_index + np.arange(len(values)),
        values,
    )
    return nodes


def prune_tree(tree: np.ndarray, depth: int) -> np.ndarray:
    """Return the tree truncated to ``depth`` levels of splits."""
    level_start, level_end = 0, 1
    for _ in range(depth):
        level_start, level_end = level_end, level_end + 2 * np.count_nonzero(
            tree["gain"][level_start:level_end]
        )
    return np.concatenate(
        [tree[:level_start], leaves(tree["value"][level_start:level_end], level_start)]
    )


def route_rows(
    tree: np.ndarray, binned: np.ndarray, depth: int, node: np.ndarray | int = 0
) -> np.ndarray:
    """Return the node each row reaches ``depth`` levels below ``node``. ``binned`` has shape (columns, rows)."""
    row_indices = np.arange(binned.shape[1])
    offset = tree["column"].astype(np.intp) * len(row_indices)
    left = tree["left"].copy()
    low = tree["low"].astype(binned.dtype)
    high = tree["high"].astype(binned.dtype)
    for _ in range(depth):
        value = binned.take(offset.take(node) + row_indices)
        node = left.take(node) + (
            (value >= low.take(node)) & (value <= high.take(node))
        )
    return np.broadcast_to(node, len(row_indices))


class TreePaths:
    """The split bins and end nodes of a tree's upper levels, indexed by path (an integer with one bit per level)."""

    def __init__(self, tree: np.ndarray, bins: FeatureBins, depth: int) -> None:
        self.tree = tree
        self.lower_levels = max(0, depth - _MAX_BITMASK_DEPTH)
        self.tests, self.ends = [], np.zeros(1, np.intp)
        split_bins = bins.starts[tree["column"]] + tree["low"] * (tree["gain"] > 0)
        for _ in range(depth - self.lower_levels):
            self.tests.append(split_bins[self.ends])
            left = tree["left"][self.ends]
            self.ends = np.concatenate([left, left + (tree["gain"][self.ends] > 0)])


class BatchRouter:
    """Routes one batch through many trees. Each candidate split is evaluated once, as a bitmask with one bit per row."""

    def __init__(self, binned: np.ndarray, bins: FeatureBins) -> None:
        comparisons = [np.greater_equal] * len(bins.edges) + [np.equal] * len(
            bins.categories
        )
        columns = zip(comparisons, binned, np.diff(bins.starts))
        self.binned = binned
        self.passing = np.array(
            [
                np.packbits(compare(values, i))
                for compare, values, size in columns
                for i in range(size)
            ]
        )
        self.reaching = np.empty(
            (1 << _MAX_BITMASK_DEPTH, self.passing.shape[1]), np.uint8
        )

    def nodes(self, paths: TreePaths) -> np.ndarray:
        """Return the node each row reaches."""
        row_paths = np.zeros(self.binned.shape[1], np.uint16)
        self.reaching[0] = 0xFF
        for split_bins in paths.tests:
            left = self.reaching[: len(split_bins)]
            right = self.reaching[len(split_bins) : 2 * len(split_bins)]
            self.passing.take(split_bins, axis=0, out=right, mode="clip")
            right &= left
            left ^= right
            row_paths += np.unpackbits(
                np.bitwise_or.reduce(right), count=len(row_paths)
            ) * np.uint16(len(split_bins))
        node_indices = paths.ends.take(row_paths)
        return (
            route_rows(paths.tree, self.binned, paths.lower_levels, node_indices)
            if paths.lower_levels
            else node_indices
        )


def bootstrap(row_seeds: np.ndarray, seed: int, tree_index: int) -> np.ndarray:
    """Return each row's bootstrap count for a tree, derived deterministically from the row's random 64-bit seed."""
    multiplier = (
        np.random.SeedSequence([seed % 2**64, tree_index]).generate_state(
            1, np.uint64
        )[0]
        | 1
    )
    return _POISSON_LOOKUP.take((row_seeds * multiplier >> 48).view(np.int64))


def update_histograms(
    histograms: np.ndarray,
    bin_offsets: np.ndarray,
    histogram_indices: np.ndarray,
    binned: np.ndarray,
    row_stats: np.ndarray,
) -> None:
    """Add rows to their histograms in place. ``row_stats`` packs weight and weighted label into one complex number."""
    flat_histograms = histograms.reshape(-1)
    base_offsets = histogram_indices * bin_offsets[-1]
    for offset, column in zip(bin_offsets, binned):
        np.add.at(flat_histograms[offset:], base_offsets + column, row_stats)


def find_best_splits(
    histograms: np.ndarray,
    bins: FeatureBins,
    params: TreeParams,
    rng: np.random.Generator,
) -> np.ndarray:
    """Return the split that most reduces squared error for each node's histogram. The gain is 0 if none reduces it."""
    columns = np.split(histograms, bins.starts[1:-1], axis=1)
    total = columns[0].sum(axis=1, keepdims=True)
    num_numeric = len(bins.edges)
    right = np.hstack(
        [
            *(
                column[:, ::-1].cumsum(axis=1)[:, ::-1]
                for column in columns[:num_numeric]
            ),
            *columns[num_numeric:],
        ]
    )
    left = total - right
    mean, left_mean, right_mean = (
        stats.imag / np.maximum(stats.real, 1) for stats in (total, left, right)
    )

    feature_mask = np.arange(bins.feature_count) < math.ceil(
        params.feature_share * bins.feature_count
    )
    feature_indices = bins.features()
    is_candidate = rng.permuted(np.tile(feature_mask, (len(total), 1)), axis=1)[
        :, feature_indices
    ] & (feature_indices >= 0)
    is_candidate &= np.minimum(left.real, right.real) >= params.min_leaf_rows
    gains = (
        is_candidate
        * left.real
        * right.real
        / np.maximum(total.real, 1)
        * (left_mean - right_mean) ** 2
    )

    splits = np.zeros(len(total), SPLIT_DTYPE)
    best = (np.arange(len(total)), gains.argmax(axis=1))
    splits["bin"], splits["gain"], splits["mean"] = best[1], gains[best], mean[:, 0]
    splits["sides"] = np.column_stack([left_mean[best], right_mean[best]])
    splits["lighter"] = right.real[best] < left.real[best]
    return splits


def derive_child_histograms(
    smaller_histograms: np.ndarray, parent_histograms: np.ndarray, splits: np.ndarray
) -> np.ndarray:
    """Return both child histograms of each split. The larger child's is the parent's minus the smaller child's."""
    smaller_side = splits["lighter"][splits["gain"] > 0]
    children = np.empty((2 * len(smaller_side), parent_histograms.shape[1]), complex)
    left = 2 * np.arange(len(smaller_side))
    children[left + smaller_side], children[left + 1 - smaller_side] = (
        smaller_histograms,
        parent_histograms - smaller_histograms,
    )
    return children


def extended(tree: np.ndarray, splits: np.ndarray, bins: FeatureBins) -> np.ndarray:
    """Return the tree with ``splits`` applied to its deepest level and the new leaves appended."""
    valid_splits = splits[splits["gain"] > 0]
    new_tree = np.concatenate(
        [tree, leaves(valid_splits["sides"].reshape(-1), len(tree))]
    )
    frontier = new_tree[len(tree) - len(splits) : len(tree)]
    is_split = splits["gain"] > 0
    column = np.searchsorted(bins.starts, valid_splits["bin"], side="right") - 1
    low = valid_splits["bin"] - bins.starts[column]
    high = np.where(column < len(bins.edges), np.diff(bins.starts)[column] - 1, low)
    left = len(tree) + 2 * np.arange(len(valid_splits))
    frontier["value"] = splits["mean"]
    for name, values in {
        "column": column,
        "low": low,
        "high": high,
        "left": left,
        "gain": valid_splits["gain"],
    }.items():
        frontier[name][is_split] = values
    return new_tree
