"""Shingling, circulant MinHash signatures (Li and Li, 2022), and exact Jaccard similarity checks."""

from collections.abc import Iterator
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.lib.stride_tricks import sliding_window_view

from cartclock.llm.batches import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    spans,
    split_words,
)

_UNIVERSE_SIZE = 1 << 20
_SHINGLE_BATCH_SIZE = 2_048
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit integers."""
    values = values * _GOLDEN_RATIO
    return values ^ (values >> np.uint64(29))


def build_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return each text's distinct shingles of ``shingle_size`` words, as sorted 64-bit hashes.

    Words are split on ASCII whitespace, with A-Z lowercased. A text with fewer than ``shingle_size`` words
    produces one shorter shingle, and a text with no words produces an empty set.
    """
    words = split_words(pc.ascii_lower(texts))
    vocab_bytes = words.vocabulary.cast(pa.large_binary()).to_pylist()
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
    )[words.codes]
    return [
        _hash_distinct_shingles(hashes[start:stop], shingle_size)
        for start, stop in pairwise(words.offsets.tolist())
    ]


def _hash_distinct_shingles(word_hashes: np.ndarray, shingle_size: int) -> np.ndarray:
    num_shingles = max(1, len(word_hashes) - shingle_size + 1)
    shingles = word_hashes[:num_shingles]
    for shift in range(1, min(shingle_size, len(word_hashes))):
        shingles = mix_bits(shingles) + word_hashes[shift : shift + num_shingles]
    shingles = np.sort(shingles.view(np.int64))
    return np.concatenate([shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]])


class CirculantMinHash:
    """Computes all coordinates of a MinHash signature from just two permutations.

    The first permutation maps a set's elements to random positions. Coordinate ``k`` is the element that
    minimizes the second permutation, shifted circularly by ``k`` positions. An element's values for all
    coordinates are therefore contiguous in memory.

    The signature stores the element rather than the minimum value, which would be near 0 for every long
    text and make unrelated texts collide in the same bucket.
    """

    def __init__(self, num_bands: int, rows_per_band: int, seed: int) -> None:
        rng = np.random.default_rng(seed % 2**64)
        self._shape = (num_bands, rows_per_band)
        self._scatter = rng.permutation(_UNIVERSE_SIZE).astype(np.int32)
        self._circle = np.resize(
            rng.permutation(_UNIVERSE_SIZE).astype(np.int32),
            _UNIVERSE_SIZE + num_bands * rows_per_band - 1,
        )

    @cached_property
    def _place_of_value(self) -> np.ndarray:
        inverse_permutation = np.empty(_UNIVERSE_SIZE, np.int32)
        inverse_permutation[self._circle[:_UNIVERSE_SIZE]] = np.arange(_UNIVERSE_SIZE)
        return inverse_permutation

    def signatures(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Return one signature per sorted set. The fraction of matching coordinates estimates Jaccard similarity.

        If several elements map to the same position, the largest is used. An empty set produces all zeros.
        """
        shifts = np.arange(self._shape[0] * self._shape[1])
        windows = sliding_window_view(self._circle, len(shifts))
        signatures = np.zeros((len(shingle_sets), len(shifts)), np.int64)
        shingle_by_position = np.empty(_UNIVERSE_SIZE, np.int64)
        for signature, shingles in zip(signatures, shingle_sets):
            if not len(shingles):
                continue
            positions = self._scatter[shingles & (_UNIVERSE_SIZE - 1)].astype(np.intp)
            min_values = windows[positions[:_SHINGLE_BATCH_SIZE]].min(axis=0)
            for start in range(
                _SHINGLE_BATCH_SIZE, len(positions), _SHINGLE_BATCH_SIZE
            ):
                np.minimum(
                    min_values,
                    windows[positions[start : start + _SHINGLE_BATCH_SIZE]].min(axis=0),
                    out=min_values,
                )
            shingle_by_position[positions] = shingles
            shingle_by_position.take(
                self._place_of_value[min_values] - shifts, mode="wrap", out=signature
            )
        return signatures

    def buckets(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Return one row per set, with a 64-bit LSH bucket key for each band of its signature."""
        bands = (
            self.signatures(shingle_sets)
            .astype(np.uint64)
            .reshape(len(shingle_sets), *self._shape)
        )
        keys = mix_bits(np.arange(1, self._shape[0] + 1, dtype=np.uint64))
        for row in range(self._shape[1]):
            keys = mix_bits(keys + bands[:, :, row])
        return keys.view(np.int64)


def list_column_to_arrays(column: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
    """Return one NumPy array view per row of a list column."""
    values = pc.list_flatten(column).to_numpy()
    offsets = lengths_to_offsets(pc.list_value_length(column).to_numpy())
    return [values[start:stop] for start, stop in pairwise(offsets.tolist())]


def meets_jaccard_threshold(
    left: np.ndarray, right: np.ndarray, threshold_pct: int
) -> bool:
    """Return whether two sorted, non-empty sets have a Jaccard similarity of at least ``threshold_pct`` percent."""
    intersection_size = int(
        np.count_nonzero(right.take(np.searchsorted(right, left), mode="clip") == left)
    )
    return 100 * intersection_size >= threshold_pct * (
        len(left) + len(right) - intersection_size
    )


def find_similar_sets(
    queries: list[np.ndarray], candidates: list[np.ndarray], threshold_pct: int
) -> Iterator[np.ndarray]:
    """For each query, yield the indices of ``candidates`` with Jaccard similarity of at least ``threshold_pct`` percent.

    The inverted index stores each candidate's symmetric difference from the majority set (the elements in
    more than half of the candidates). This preserves pairwise differences, and keeps the index small when
    the candidates are many near duplicates of one text.
    """
    values, counts = np.unique(np.concatenate(candidates), return_counts=True)
    majority_set = values[2 * counts > len(candidates)]
    deltas = [
        np.setxor1d(candidate, majority_set, assume_unique=True)
        for candidate in candidates
    ]
    sizes = np.array([len(candidate) for candidate in candidates])
    delta_sizes = np.array([len(delta) for delta in deltas])
    postings = np.concatenate(deltas)
    order = np.argsort(postings)
    postings = postings[order]
    candidate_ids = offsets_to_segment_ids(lengths_to_offsets(delta_sizes))[order]
    for query in queries:
        delta = np.setxor1d(query, majority_set, assume_unique=True)
        starts = np.searchsorted(postings, delta)
        matched_ids = candidate_ids[
            spans(starts, np.searchsorted(postings, delta, side="right") - starts)
        ]
        sym_diff_sizes = (
            len(delta)
            + delta_sizes
            - 2 * np.bincount(matched_ids, minlength=len(candidates))
        )
        total_sizes = len(query) + sizes
        yield np.flatnonzero(
            100 * (total_sizes - sym_diff_sizes)
            >= threshold_pct * (total_sizes + sym_diff_sizes)
        )
