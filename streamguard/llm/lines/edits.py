"""Vectorized banded edit distance for pairs of lines, and segment keys for generating candidate pairs."""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from streamguard.llm.arrays import GOLDEN_GAMMA, lengths_to_offsets, from_binary, mix64

_GOLDEN_GAMMA_INVERSE = np.uint64(pow(int(GOLDEN_GAMMA), -1, 1 << 64))
_MAX_BAND_EDITS = 15
# Number of characters to compare, across all pairs, before pruning pairs that have finished or exceeded the limit.
_CELLS_PER_BATCH = 1 << 18


class Lines(NamedTuple):
    """Ragged array of code points, where line i is `points[bounds[i]:bounds[i + 1]]`."""

    points: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Lines":
        """Decode a column of UTF-8 lines into code points."""
        utf32_bytes = (
            from_binary(texts, np.uint8)[0].tobytes().decode().encode("utf-32-le")
        )
        return cls(
            np.frombuffer(utf32_bytes, "<u4"),
            lengths_to_offsets(pc.utf8_length(texts).to_numpy()),
        )

    @property
    def lengths(self) -> np.ndarray:
        """The number of code points in each line."""
        return np.diff(self.bounds)

    def parities(self) -> np.ndarray:
        """Return a 64-bit signature per line. Each character bigram flips one bit, so an edit changes at most four."""
        bigram_hashes = (
            self.points[:-1] * np.uint32(0x01000193) + self.points[1:]
        ) * np.uint32(0x9E3779B1)
        prefix_xor = np.zeros(len(self.points), np.uint64)
        np.bitwise_xor.accumulate(
            np.uint64(1) << (bigram_hashes >> 26).astype(np.uint64), out=prefix_xor[1:]
        )
        return prefix_xor[self.bounds[1:] - 1] ^ prefix_xor[self.bounds[:-1]]


@dataclass(frozen=True)
class EditTolerance:
    """Near-duplicate threshold: one edit per `chars_per_edit` characters of the shorter line, up to `max_edits`."""

    max_edits: int = 3
    chars_per_edit: int = 16

    def __post_init__(self) -> None:
        if not 0 <= self.max_edits <= _MAX_BAND_EDITS or self.chars_per_edit < 2:
            raise ValueError(
                f"allow up to {_MAX_BAND_EDITS} edits, and at most one in two characters"
            )

    def edits(self, shorter_lengths: np.ndarray) -> np.ndarray:
        """Return the allowed edit distance for each pair, given the length of its shorter line."""
        return np.minimum(shorter_lengths // self.chars_per_edit, self.max_edits)


def build_segment_keys(
    lines: Lines, tolerance: EditTolerance
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the join keys, their line indices, and whether each key is an indexed segment or only a probe.

    Implements Pass-Join (Li, Deng, Wang and Feng, 2011). A line that allows t edits is split into t + 1 segments, at
    least one of which appears unchanged in any near duplicate. For each possible length of a shorter match, a line
    probes the few substrings to which that length's segments could have shifted. Each key includes the line length and
    the segment number. Indexed segments also act as probes.
    """
    powers, inverses = (
        np.cumprod(np.full(len(lines.points), base))
        for base in (GOLDEN_GAMMA, _GOLDEN_GAMMA_INVERSE)
    )
    prefix_sums = np.concatenate(
        [np.zeros(1, np.uint64), np.cumsum(lines.points * powers)]
    )
    key_batches = [(np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, bool))]
    for edits, length_diff, segment_no, shift in _iter_probe_substrings(
        tolerance.max_edits
    ):
        rows = np.flatnonzero(tolerance.edits(lines.lengths - length_diff) == edits)
        length = lines.lengths[rows] - length_diff
        start, stop = (
            lines.bounds[rows] + shift + length * boundary // (edits + 1)
            for boundary in (segment_no, segment_no + 1)
        )
        keys = mix64(
            (prefix_sums[stop] - prefix_sums[start]) * inverses[start]
            + mix64(length << 8 | segment_no)
        )
        key_batches.append((keys, rows, np.full(len(rows), length_diff == shift == 0)))
    return tuple(map(np.concatenate, zip(*key_batches)))


def banded_edit_distances(
    lines: Lines, left: np.ndarray, right: np.ndarray, max_edits: int
) -> np.ndarray:
    """Return each line pair's edit distance if it is at most `max_edits`, otherwise some value above `max_edits`.

    Uses Hyyrö's (2003) diagonal variant of Myers's bit-vector algorithm. The band's vertical deltas in each column
    are packed into machine words, and the distance is tracked along the diagonal that ends in the last cell.
    """
    swapped = lines.lengths[left] < lines.lengths[right]
    longer = np.where(swapped, right, left)
    shorter = np.where(swapped, left, right)
    distances = lines.lengths[longer] - lines.lengths[shorter]
    diagonals = (max_edits + distances).astype(np.uint32)
    vertical_pos = np.full(len(left), ~np.uint32(0) << np.uint32(max_edits))
    vertical_neg = np.zeros(len(left), np.uint32)
    start, ends = 0, lines.lengths[shorter]
    while len(active := np.flatnonzero((distances <= max_edits) & (ends > start))):
        columns = np.arange(
            start,
            min(
                start + max(_CELLS_PER_BATCH // len(active), 16),
                2 * start + 64,
                ends[active].max(),
            ),
        )
        vp = vertical_pos[active]
        vn = vertical_neg[active]
        diagonal_zero = _build_match_masks(
            lines, longer[active], shorter[active], columns, max_edits
        )
        for d0 in diagonal_zero:
            d0 |= (((d0 & vp) + vp) ^ vp) | vn
            hp = vn | ~(d0 | vp)
            hn = d0 & vp
            d0_shifted = d0 >> 1
            vp, vn = hn | ~(d0_shifted | hp), d0_shifted & hp
        vertical_pos[active], vertical_neg[active] = vp, vn
        increments = ((diagonal_zero >> diagonals[active]) & 1 == 0) & (
            columns[:, None] < ends[active]
        )
        distances[active] += increments.sum(axis=0)
        start += len(columns)
    return distances


def _iter_probe_substrings(max_edits: int) -> Iterator[tuple[int, int, int, int]]:
    """Yield `(edits, length_diff, segment_no, shift)` for each substring to probe.

    Shifts are bounded because some unchanged segment has no more edits than segments on each side of it.
    """
    for edits in range(1, max_edits + 1):
        for length_diff in range(edits + 1):
            for segment_no in range(edits + 1):
                segments_after = edits - segment_no
                for shift in range(
                    max(-segment_no, length_diff - segments_after),
                    min(segment_no, length_diff + segments_after) + 1,
                ):
                    yield edits, length_diff, segment_no, shift


def _build_match_masks(
    lines: Lines,
    longer: np.ndarray,
    shorter: np.ndarray,
    columns: np.ndarray,
    max_edits: int,
) -> np.ndarray:
    """Return a bitmask per column and pair of the band positions where the longer line matches the shorter one."""
    positions = np.arange(columns[0] - max_edits, columns[-1] + max_edits + 1)[:, None]
    band = lines.points.take(lines.bounds[longer] + positions, mode="clip")
    band[(positions < 0) | (positions >= lines.lengths[longer])] = np.iinfo(
        np.uint32
    ).max
    target_chars = lines.points.take(
        lines.bounds[shorter] + columns[:, None], mode="clip"
    )
    masks = np.zeros(target_chars.shape, np.uint32)
    for bit in range(2 * max_edits + 1):
        masks |= (band[bit : bit + len(columns)] == target_chars).astype(
            np.uint32
        ) << bit
    return masks
