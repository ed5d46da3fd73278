"""SimHash fingerprints of sliding windows, and an index that finds all fingerprints within a Hamming radius."""

from collections.abc import Iterable, Iterator

import numpy as np

from streamguard.llm.arrays import concat_ranges, find_run_offsets

_NUM_BIT_PLANES = 6
MAX_WINDOW = (1 << _NUM_BIT_PLANES) - 1

_NUM_BLOCKS = 4
_BLOCK_BITS = 16
_BLOCK_INDICES = np.arange(_NUM_BLOCKS, dtype=np.int32)
# Each lookup table entry packs one 4-bit distance per block. Given the entries for a fingerprint's four blocks, the
# mask selects each block's own distance, and the multiplier sums them into the top twelve bits.
_BLOCK_BIT_MASK = np.uint64(0x000F_00F0_0F00_F000)
_SUM_MULTIPLIER = np.uint64(0x0000_0100_1001_0010)
_SUM_SHIFT = 52


def iter_prefix_fingerprints(columns: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Yield the running SimHash (Charikar, 2002) of a batch of windows after each column of word hashes.

    A bit is set if at least half the words have it set. A window's 64 counters are bit-sliced, one array per bit
    plane, so each word costs about a dozen operations. The counters start mid-range, and steps alternate between
    decrementing on a clear bit and incrementing on a set bit, which makes the top plane the fingerprint. The yielded
    array is updated in place, so it is only valid until the next iteration.
    """
    planes = None
    for step, column in enumerate(columns):
        if step == MAX_WINDOW:
            raise ValueError(f"a window has at most {MAX_WINDOW} words")
        if planes is None:
            planes = [np.zeros_like(column) for _ in range(_NUM_BIT_PLANES - 1)] + [
                ~np.zeros_like(column)
            ]
        if step % 2:
            carry = column
            for plane in planes[:-1]:
                carry, flip_mask = plane & carry, carry
                plane ^= flip_mask
        else:
            carry = ~column
            for plane in planes[:-1]:
                plane ^= carry
                carry &= plane
        planes[-1] ^= carry
        yield planes[-1]


def compute_fingerprints(windows: np.ndarray) -> np.ndarray:
    """Compute the SimHash of each row of word hashes."""
    *_, fingerprints = iter_prefix_fingerprints(np.ascontiguousarray(windows.T))
    return fingerprints


class HammingIndex:
    """Multi-index hashing (Norouzi, Punjani and Fleet, 2012) over four 16-bit blocks.

    Fingerprints within `radius` differ by at most `radius // 4` bits in some block. Each block is indexed under
    every value within that distance, so a query takes four lookups and has no false negatives.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int) -> None:
        self._stored = fingerprints
        self._radius = radius
        flip_masks = np.flatnonzero(
            np.bitwise_count(np.arange(1 << _BLOCK_BITS)) <= radius // _NUM_BLOCKS
        ).astype(np.int32)
        neighbours = (
            fingerprints.view(np.uint16).reshape(-1, _NUM_BLOCKS, 1) ^ flip_masks
        )
        self._gaps = np.zeros(1 << _BLOCK_BITS, np.uint16)
        for block_values in fingerprints.view(np.uint16).reshape(-1, _NUM_BLOCKS).T:
            self._gaps = self._gaps << 4 | _min_hamming_distances(block_values)
        keys = (neighbours * _NUM_BLOCKS + _BLOCK_INDICES[:, None]).ravel()
        order = np.argsort(keys)
        self._bounds = find_run_offsets(keys[order]).astype(np.int32)
        self._keys = keys[order[self._bounds[:-1]]]
        self._entries = (order // (_NUM_BLOCKS * len(flip_masks))).astype(np.int32)

    def possible(self, queries: np.ndarray) -> np.ndarray:
        """Return the indices of the queries that may have a match within the radius.

        Summing each block's distance to the nearest indexed block gives a lower bound on the Hamming distance. When
        that bound exceeds the radius, as it nearly always does, no posting list needs to be read.
        """
        lower_bounds = self._gaps.take(queries.view(np.uint16), mode="clip").view("<u8")
        lower_bounds &= _BLOCK_BIT_MASK
        lower_bounds *= _SUM_MULTIPLIER
        return (lower_bounds < (self._radius + 1) << _SUM_SHIFT).nonzero()[0]

    def search(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the query indices and stored fingerprint indices of all pairs within the radius."""
        keys = (
            queries.view(np.uint16).reshape(-1, _NUM_BLOCKS) * np.int32(_NUM_BLOCKS)
            + _BLOCK_INDICES
        ).ravel()
        key_idx = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
        hits = np.flatnonzero(self._keys[key_idx] == keys)
        key_idx = key_idx[hits]
        lengths = self._bounds[key_idx + 1] - self._bounds[key_idx]
        query_idx = np.repeat(hits // _NUM_BLOCKS, lengths)
        stored_idx = self._entries[concat_ranges(self._bounds[key_idx], lengths)]
        in_radius = (
            np.bitwise_count(queries[query_idx] ^ self._stored[stored_idx])
            <= self._radius
        )
        return np.divmod(
            np.unique(query_idx[in_radius] * len(self._stored) + stored_idx[in_radius]),
            len(self._stored),
        )


def _min_hamming_distances(values: np.ndarray) -> np.ndarray:
    """Return the Hamming distance from every 16-bit integer to the nearest of `values`, capped at 15."""
    distances = np.full(1 << _BLOCK_BITS, 15, np.uint8)
    distances[values] = 0
    for _ in range(_BLOCK_BITS):
        # Each iteration allows the lowest bit to differ, then rotates it to the top.
        bit_clear = distances[::2].copy()
        bit_set = distances[1::2].copy()
        distances = np.concatenate(
            [np.minimum(bit_clear, bit_set + 1), np.minimum(bit_set, bit_clear + 1)]
        )
    return distances
