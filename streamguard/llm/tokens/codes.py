"""Directly addressable codes (Brisaboa, Ladra and Navarro, 2013) for unsigned 32-bit integers.

Level 0 stores the lowest bits of every value, level 1 the next bits of the values that need more, and so on. Every
level except the last has a continuation bitmap and a rank directory, which stores the number of set bits before each
512-bit block. The rank of a value's continuation bit is its index in the next level, so random access takes three
small reads per level and does not decode the surrounding data.

All integers are little-endian. The header holds the number of levels and each level's width and count as 64-bit
integers. It is followed by each level's bit-packed chunks, continuation bitmap and rank directory.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np

_MAX_WIDTH = 16
_RANK_BITS = 512
_RANK_BYTES = _RANK_BITS // 8
# Per-value overhead of the continuation bitmap and its rank directory.
_CONTINUATION_BITS = 1 + 64 / _RANK_BITS

# Positional read function, called as read_at(num_bytes, offset).
ReadAt = Callable[[int, int], bytes]


def encode(values: np.ndarray) -> Iterator[bytes]:
    """Encode `values` and yield the serialized bytes one section at a time."""
    widths = find_optimal_widths(values)
    counts = [
        _count_values_reaching_bit(values, bit)
        for bit in np.cumsum([0, *widths[:-1]]).tolist()
    ]
    yield np.array([len(widths), *np.ravel(list(zip(widths, counts)))], "<u8").tobytes()
    for width in widths[:-1]:
        continuation_mask = values >= 1 << width
        bitmap = np.zeros(_count_rank_blocks(len(values)) * _RANK_BYTES, np.uint8)
        bitmap[: (len(values) + 7) // 8] = np.packbits(
            continuation_mask, bitorder="little"
        )
        block_popcounts = (
            np.bitwise_count(bitmap.view("<u8"))
            .reshape(-1, _RANK_BYTES // 8)
            .sum(axis=1)
        )
        yield _pack_bits(values, width)
        yield bitmap.tobytes()
        yield (np.cumsum(block_popcounts) - block_popcounts).astype("<u8").tobytes()
        values = values[continuation_mask] >> width
    yield _pack_bits(values, widths[-1])


def find_optimal_widths(values: np.ndarray) -> list[int]:
    """Return the chunk widths that minimize the encoded size of `values`, lowest level first."""
    max_bits = max(int(values.max(initial=0)).bit_length(), 1)
    best_by_bit = {max_bits: (0.0, [])}
    for bit in reversed(range(max_bits)):
        count = _count_values_reaching_bit(values, bit)
        best_by_bit[bit] = min(
            (
                count * (end - bit + _CONTINUATION_BITS * (end < max_bits))
                + best_by_bit[end][0],
                [end - bit, *best_by_bit[end][1]],
            )
            for end in range(bit + 1, min(bit + _MAX_WIDTH, max_bits) + 1)
        )
    return best_by_bit[0][1]


class _Level(NamedTuple):
    width: int
    count: int
    chunks: int
    bitmap: int
    directory: int


class CodeReader:
    """Random-access reader for directly addressable codes that start at byte `offset` of a file."""

    def __init__(self, read_at: ReadAt, offset: int = 0) -> None:
        self._read_at = read_at
        self._levels = []
        num_levels = int.from_bytes(read_at(8, offset), "little")
        chunks_offset = offset + 8 + 16 * num_levels
        for width, count in (
            np.frombuffer(read_at(16 * num_levels, offset + 8), "<u8")
            .reshape(num_levels, 2)
            .tolist()
        ):
            bitmap_offset = chunks_offset + (count + 7) // 8 * width
            directory_offset = bitmap_offset + _count_rank_blocks(count) * _RANK_BYTES
            self._levels.append(
                _Level(width, count, chunks_offset, bitmap_offset, directory_offset)
            )
            chunks_offset = directory_offset + _count_rank_blocks(count) * 8

    def __len__(self) -> int:
        return self._levels[0].count

    def read(self, start: int, stop: int) -> np.ndarray:
        """Decode the values in the range [`start`, `stop`)."""
        if not 0 <= start <= stop <= len(self):
            raise IndexError(f"{start}:{stop} is no range within {len(self)} values")
        return self._from_level(0, start, stop)

    def _from_level(self, depth: int, start: int, stop: int) -> np.ndarray:
        if start == stop:
            return np.empty(0, np.uint32)
        level = self._levels[depth]
        first_group = start // 8
        num_groups = (stop + 7) // 8 - start // 8
        selection = slice(start - 8 * first_group, stop - 8 * first_group)
        values = _unpack_bits(
            self._read_at(
                num_groups * level.width, level.chunks + first_group * level.width
            ),
            level.width,
        )[selection]
        if depth + 1 < len(self._levels):
            bitmap = np.frombuffer(
                self._read_at(num_groups, level.bitmap + first_group), np.uint8
            )
            continuation_indices = np.flatnonzero(
                np.unpackbits(bitmap, bitorder="little").view(bool)[selection]
            )
            rank = self._rank(level, start)
            values[continuation_indices] |= (
                self._from_level(depth + 1, rank, rank + len(continuation_indices))
                << level.width
            )
        return values

    def _rank(self, level: _Level, position: int) -> int:
        block, bit_offset = divmod(position, _RANK_BITS)
        base_rank = int.from_bytes(
            self._read_at(8, level.directory + 8 * block), "little"
        )
        bits = int.from_bytes(
            self._read_at(_RANK_BYTES, level.bitmap + _RANK_BYTES * block), "little"
        )
        return base_rank + (bits & ((1 << bit_offset) - 1)).bit_count()


def _count_values_reaching_bit(values: np.ndarray, bit: int) -> int:
    return int(np.count_nonzero(values >= 1 << bit)) if bit else len(values)


def _count_rank_blocks(count: int) -> int:
    return -(-count // _RANK_BITS)


def _pack_bits(values: np.ndarray, width: int) -> bytes:
    """Pack the lowest `width` bits of each value. Eight values take `width` bytes, which fit in two 64-bit words."""
    groups = np.zeros((2, (len(values) + 7) // 8), "<u8")
    for lane in range(8):
        chunks = values[lane::8].astype(np.uint64) & ((1 << width) - 1)
        word, shift = divmod(lane * width, 64)
        groups[word, : len(chunks)] |= chunks << shift
        if shift + width > 64:
            groups[1, : len(chunks)] |= chunks >> (64 - shift)
    return np.ascontiguousarray(groups.T).view(np.uint8)[:, :width].tobytes()


def _unpack_bits(data: bytes, width: int) -> np.ndarray:
    padded = data + bytes(3)
    values = np.empty((len(data) // width, 8), np.uint32)
    for lane in range(8):
        offset, shift = divmod(lane * width, 8)
        values[:, lane] = (
            np.ndarray(len(values), "<u4", padded, offset, (width,)) >> shift
        )
    values &= (1 << width) - 1
    return values.ravel()
