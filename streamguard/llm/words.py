"""Vectorised tokenization and 64-bit hashing of words and n-grams over batches of texts."""

from collections.abc import Iterable, Iterator
from contextlib import AbstractContextManager
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from streamguard.cluster import session_default
from streamguard.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    from_binary,
    concat_ranges,
    mix64,
    slice_by_weight,
)

_SPACE, _LETTER, _MARK = range(3)
_WHITESPACE = b" \t\n\x0b\x0c\r"
_WHITESPACE_BYTE_CLASSES = bytes(
    _SPACE if byte in _WHITESPACE else _LETTER for byte in range(256)
)
_ALNUM_BYTE_CLASSES = bytes(
    (
        _SPACE
        if byte in _WHITESPACE
        else _LETTER if byte > 127 or chr(byte).isalnum() else _MARK
    )
    for byte in range(256)
)
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


class WordSpans(NamedTuple):
    """Byte spans of words in the UTF-8 buffer `data`. Text i contains words `bounds[i]:bounds[i + 1]`."""

    data: bytes
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return the 64-bit hash of each word."""
        return hash_spans(self.data, self.starts, self.lengths)


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Default Arrow batches to 4 MiB within this context, since tasks hold several copies of a batch in memory."""
    return session_default(
        spark, "spark.sql.execution.arrow.maxBytesPerBatch", str(4 << 20)
    )


def split_text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = 1 << 20
) -> Iterator[pa.RecordBatch]:
    """Split batches so that the `text` column holds at most `max_bytes`. An oversized text gets its own batch."""
    for batch in batches:
        for row_slice in slice_by_weight(
            pc.binary_length(batch["text"]).to_numpy(), max_bytes
        ):
            yield batch[row_slice]


def tokenize_whitespace(texts: pa.Array) -> WordSpans:
    """Lowercase ASCII letters and split texts on ASCII whitespace."""
    data, offsets = from_binary(texts, np.uint8)
    lowercased = data.tobytes().lower()
    return _find_word_spans(
        lowercased,
        np.frombuffer(lowercased.translate(_WHITESPACE_BYTE_CLASSES), np.uint8),
        offsets,
    )


def tokenize_alphanumeric(texts: pa.Array, punctuation: bool = False) -> WordSpans:
    """Split texts into case-folded alphanumeric tokens, plus punctuation runs if `punctuation` is set.

    All non-ASCII characters count as letters, except Latin-1 symbols and General Punctuation up to U+203F.
    """
    data, offsets = from_binary(pc.utf8_lower(texts), np.uint8)
    # Lowercasing does not fold sharp s or final sigma. The replacements have the same byte length, so offsets hold.
    casefolded = (
        data.tobytes().replace("ß".encode(), b"ss").replace("ς".encode(), "σ".encode())
    )
    data = np.frombuffer(casefolded, np.uint8)
    byte_classes = np.frombuffer(
        bytearray(casefolded.translate(_ALNUM_BYTE_CLASSES)), np.uint8
    )
    symbol_starts = np.flatnonzero(data == 0xC2)
    punct_starts = np.flatnonzero((data[:-1] == 0xE2) & (data[1:] == 0x80))
    byte_classes[
        np.concatenate(
            [
                symbol_starts,
                symbol_starts + 1,
                punct_starts,
                punct_starts + 1,
                punct_starts + 2,
            ]
        )
    ] = _MARK
    return _find_word_spans(
        casefolded, byte_classes if punctuation else byte_classes & _LETTER, offsets
    )


def hash_spans(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each span of `data`, reading it in 8-byte blocks."""
    uint64_view = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))
    hashes = mix64(
        (uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.astype(np.uint64) * GOLDEN_GAMMA
    )
    long_spans = np.flatnonzero(lengths > 8)
    if len(long_spans):
        block_counts = (lengths[long_spans] - 1) >> 3
        block_offsets = concat_ranges(1, block_counts) << 3
        block_lengths = np.minimum(
            np.repeat(lengths[long_spans], block_counts) - block_offsets, 8
        )
        blocks = (
            uint64_view[np.repeat(starts[long_spans], block_counts) + block_offsets]
            & _LOW_BYTE_MASKS[block_lengths]
        )
        hashes[long_spans] += np.add.reduceat(
            mix64(blocks - block_offsets.astype(np.uint64) * GOLDEN_GAMMA),
            lengths_to_offsets(block_counts)[:-1],
        )
    return hashes


def hash_ngrams(word_hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash every `n` consecutive words along the last axis, ignoring text boundaries."""
    num_ngrams = max(word_hashes.shape[-1] - n + 1, 0)
    ngram_hashes = word_hashes[..., :num_ngrams].copy()
    for offset in range(1, n):
        ngram_hashes *= GOLDEN_GAMMA
        ngram_hashes += word_hashes[..., offset : offset + num_ngrams]
    return mix64(ngram_hashes)


def _find_word_spans(
    data: bytes, byte_classes: np.ndarray, offsets: np.ndarray
) -> WordSpans:
    is_boundary = np.empty(len(byte_classes) + 1, bool)
    np.not_equal(byte_classes[1:], byte_classes[:-1], out=is_boundary[1:-1])
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    word_indices = np.flatnonzero(byte_classes[boundaries[:-1]] != _SPACE)
    starts = boundaries[word_indices]
    return WordSpans(
        data,
        starts,
        boundaries[word_indices + 1] - starts,
        np.searchsorted(starts, offsets),
    )
