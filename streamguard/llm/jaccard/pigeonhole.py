"""Partition-based filter for set similarity joins (Deng, Li, Wen and Feng, 2015).

Similar sets differ by at most H shingles, for some bound H. Hash-partition the shingles into segments and allocate
H + 1 units, at most two per segment. By the pigeonhole principle, some segment has fewer differences than units: the
sets are either equal in that segment or, if it has two units, differ by one shingle. Any allocation is correct, so
each set picks the one that probes the shortest posting lists.

Sets of similar size must use the same segments, so sizes are grouped into bands. A set is indexed in its home band,
and also probes the band below if that band could contain a match.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from streamguard.llm.arrays import (
    lengths_to_offsets,
    lengths_to_run_ids,
    concat_ranges,
    find_run_offsets,
    mix64,
)
from streamguard.llm.jaccard.sets import ShingleSets

_LEAST_BAND_RATIO = 1.5
# Having more segments than units lets a set skip segments that are empty or dominated by boilerplate.
_SEGMENTS_PER_UNIT = 1.25


class Segments(NamedTuple):
    """Shingle sets partitioned into segments, once per assignment of a set to a size band."""

    # Per assignment: set index, whether this is its home band, units for smaller matches, and units for all matches.
    sets: np.ndarray
    resident: np.ndarray
    units: np.ndarray
    all_units: np.ndarray
    # Per segment: assignment index, shingle count, and a key hashed from the band, segment number and shingles.
    stays: np.ndarray
    lengths: np.ndarray
    keys: np.ndarray
    # The shingles of each assignment, ordered by segment.
    shingles: np.ndarray

    def deletion_keys(self) -> np.ndarray:
        """Return, for each shingle, the key of its segment with that shingle removed."""
        return np.repeat(self.keys, self.lengths) - self.shingles


@dataclass(frozen=True)
class SimilarityConfig:
    """Matching settings: the shingle width (`shingle_words`) and the minimum Jaccard similarity (`percent`)."""

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "a shingle needs a word, and the threshold must be from 1 to 100 percent"
            )

    def links(
        self, overlap: np.ndarray, left_size: np.ndarray, right_size: np.ndarray
    ) -> np.ndarray:
        """Return whether sets of the given sizes with `overlap` shingles in common meet the similarity threshold."""
        return 100 * overlap >= self.percent * (left_size + right_size - overlap)

    def cut(self, sets: ShingleSets) -> Segments:
        """Partition each non-empty set into segments for every band it is assigned to."""
        band_limits = self._band_tops()
        non_empty = np.flatnonzero(sets.sizes)
        home_bands = np.searchsorted(band_limits, sets.sizes[non_empty])
        probes_lower = (
            self.percent * sets.sizes[non_empty] <= 100 * band_limits[home_bands - 1]
        )
        rows = np.concatenate([non_empty, non_empty[probes_lower]])
        bands = np.concatenate([home_bands, home_bands[probes_lower] - 1])
        is_home_band = np.arange(len(rows)) < len(non_empty)
        sizes = sets.sizes[rows]
        units = self._units(sizes, np.minimum(sizes, band_limits[bands]))
        all_units = np.where(
            is_home_band, self._units(sizes, sizes * 100 // self.percent), units
        )

        segment_counts = np.ceil(
            _SEGMENTS_PER_UNIT
            * self._units(band_limits, band_limits * 100 // self.percent)
        ).astype(np.int64)[bands]
        shingles = sets.shingles[concat_ranges(sets.bounds[rows], sizes)]
        segment_nos = (
            (shingles >> 32) * np.repeat(segment_counts.astype(np.uint64), sizes) >> 32
        ).view(np.int64)
        segment_ids = segment_nos + np.repeat(
            lengths_to_offsets(segment_counts)[:-1], sizes
        )
        run_offsets = find_run_offsets(segment_ids)
        keys = mix64(concat_ranges(bands << 40, segment_counts))
        keys[segment_ids[run_offsets[:-1]]] += np.add.reduceat(
            shingles, run_offsets[:-1]
        )
        lengths = np.bincount(segment_ids, minlength=len(keys))
        return Segments(
            rows,
            is_home_band,
            units,
            all_units,
            lengths_to_run_ids(segment_counts),
            lengths,
            keys,
            shingles,
        )

    def _units(self, left_size: np.ndarray, right_size: np.ndarray) -> np.ndarray:
        """Return the maximum symmetric difference between matching sets of the given sizes, plus one."""
        return (left_size + right_size) * (100 - self.percent) // (
            100 + self.percent
        ) + 1

    def _band_tops(self) -> np.ndarray:
        """Return each band's maximum set size, spaced so that matching sets fall in the same or adjacent bands."""
        band_limits = [0, 4]
        while band_limits[-1] < 1 << 31:
            band_limits.append(
                int(band_limits[-1] * max(_LEAST_BAND_RATIO, 100 / self.percent)) + 1
            )
        return np.array(band_limits)


def allocate_segment_units(
    segments: Segments, first_costs: np.ndarray, second_costs: np.ndarray
) -> np.ndarray:
    """Greedily allocate each band assignment's units to segments by lowest cost; a second unit requires the first."""
    costs = np.concatenate([first_costs, np.maximum(first_costs, second_costs)])
    cost_order = np.lexsort((costs, np.tile(segments.stays, 2)))
    starts = 2 * np.searchsorted(segments.stays, np.arange(len(segments.units)))
    selected = cost_order[concat_ranges(starts, segments.units)]
    return np.bincount(selected % max(len(first_costs), 1), minlength=len(first_costs))
