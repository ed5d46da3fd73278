"""Hashed shingle sets and exact pairwise comparison between two blocks of sets."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from streamguard.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    lengths_to_run_ids,
    concat_ranges,
    find_run_offsets,
    mix64,
    slice_by_weight,
)
from streamguard.llm.words import hash_ngrams, tokenize_whitespace

# Shingles shared by more than this fraction of a block's pairs are cheaper to count by matrix multiplication.
_DENSE_FRACTION = 1 / 400
_SLICE_SIZE = 1 << 20


class ShingleSets(NamedTuple):
    """Ragged array of sorted, distinct shingles, where set i is `shingles[bounds[i]:bounds[i + 1]]`."""

    shingles: np.ndarray
    bounds: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        """The number of shingles in each set."""
        return np.diff(self.bounds)


def build_shingle_sets(texts: pa.Array, width: int) -> ShingleSets:
    """Build each text's set of `width`-word shingles. Shorter texts yield one shingle, or none if they have no words."""
    words = tokenize_whitespace(texts)
    word_counts = np.diff(words.bounds)
    padding = np.where(word_counts > 0, np.maximum(width - word_counts, 0), 0)
    padded_hashes = np.insert(
        words.hashes(), np.repeat(words.bounds[1:], padding), GOLDEN_GAMMA
    )
    shingle_counts = np.maximum(word_counts + padding - width + 1, 0)
    shingles = hash_ngrams(padded_hashes, width)[
        concat_ranges(lengths_to_offsets(word_counts + padding)[:-1], shingle_counts)
    ]
    offsets = lengths_to_offsets(shingle_counts)
    for start, stop in zip(offsets.tolist(), offsets[1:].tolist()):
        shingles[start:stop].sort()
    unique_indices = find_run_offsets(shingles, lengths_to_run_ids(shingle_counts))[:-1]
    return ShingleSets(
        shingles[unique_indices], np.searchsorted(unique_indices, offsets)
    )


def compute_set_digests(sets: ShingleSets) -> np.ndarray:
    """Return a digest of two 64-bit sums per set. Identical sets have the same digest."""
    prefix_sums = np.zeros((len(sets.shingles) + 1, 2), np.uint64)
    np.cumsum(sets.shingles, out=prefix_sums[1:, 0])
    np.cumsum(mix64(sets.shingles), out=prefix_sums[1:, 1])
    return np.diff(prefix_sums[sets.bounds], axis=0)


def compute_intersection_sizes(left: ShingleSets, right: ShingleSets) -> np.ndarray:
    """Return the matrix of intersection sizes between every set in `left` and every set in `right`."""
    num_left = len(left.sizes)
    num_right = len(right.sizes)
    shingles = np.concatenate([left.shingles, right.shingles])
    order = np.argsort(shingles, kind="stable")
    set_ids = lengths_to_run_ids(np.concatenate([left.sizes, right.sizes]))[order]
    offsets = find_run_offsets(shingles[order])
    starts = offsets[:-1]
    lengths = np.diff(offsets)
    left_counts = np.diff(lengths_to_offsets(set_ids < num_left)[offsets])
    right_counts = lengths - left_counts
    pair_counts = left_counts * right_counts
    is_dense = pair_counts > num_left * num_right * _DENSE_FRACTION
    dense_runs = np.flatnonzero(is_dense)
    sparse_runs = np.flatnonzero(~is_dense & (pair_counts > 0))

    overlaps = np.zeros((num_left, num_right), np.int64)
    for chunk in slice_by_weight(
        np.full(len(dense_runs), num_left + num_right), _SLICE_SIZE
    ):
        runs = dense_runs[chunk]
        incidence = np.zeros((num_left + num_right, len(runs)), np.float32)
        incidence[
            set_ids[concat_ranges(starts[runs], lengths[runs])],
            lengths_to_run_ids(lengths[runs]),
        ] = 1
        overlaps += (incidence[:num_left] @ incidence[num_left:].T).astype(np.int64)
    for chunk in slice_by_weight(pair_counts[sparse_runs], _SLICE_SIZE):
        runs = sparse_runs[chunk]
        left_runs = np.repeat(runs, left_counts[runs])
        rows = np.repeat(
            set_ids[concat_ranges(starts[runs], left_counts[runs])],
            right_counts[left_runs],
        )
        columns = (
            set_ids[
                concat_ranges(
                    starts[left_runs] + left_counts[left_runs], right_counts[left_runs]
                )
            ]
            - num_left
        )
        overlaps += np.bincount(
            rows * num_right + columns, minlength=overlaps.size
        ).reshape(overlaps.shape)
    return overlaps


def find_component_roots(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the minimum node in each node's connected component, given edges between `src` and `dst`."""
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        is_unmerged = roots[src] != roots[dst]
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
    return roots
