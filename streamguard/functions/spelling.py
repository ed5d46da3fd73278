"""Arrow UDFs for name normalization and fuzzy matching that have no built-in Spark equivalent."""

import sys
import unicodedata

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from streamguard.functions.text import PADDING_CHARS

# Serialize this module with the task closure, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Odd 64-bit multipliers for the polynomial string hash and for the edit position.
_HASH_BASE = 0x9E3779B97F4A7C15
_POSITION_MULTIPLIER = 0xC2B2AE3D27D4EB4F


def normalize_name(name: Column | str) -> Column:
    """Normalize a name's character width, case and padding by applying NFKC, lowercasing and trimming."""

    @arrow_udf("string")
    def normalize_batch(names: pa.Array) -> pa.Array:
        normalized = [
            text and unicodedata.normalize("NFKC", text).lower().strip(PADDING_CHARS)
            for text in names.to_pylist()
        ]
        return pa.array(normalized, pa.string())

    return normalize_batch(name)


def wildcard_hashes(text: Column | str) -> Column:
    """Hash every variant of `text` in which one wildcard replaces a code point, precedes one, or is appended.

    The hashes are computed from prefix sums, so the cost is linear in the string length.
    """

    @arrow_udf("array<bigint>")
    def hash_batch(texts: pa.Array) -> pa.Array:
        return _wildcard_hashes([value or "" for value in texts.to_pylist()])

    return hash_batch(text)


def _wildcard_hashes(texts: list[str]) -> pa.ListArray:
    # Concatenate all strings into one array, terminating each with a zero-valued sentinel.
    padded_lengths = np.array([len(text) + 1 for text in texts], dtype=np.int64)
    offsets = np.concatenate([[0], np.cumsum(padded_lengths)])
    sentinel_indices = offsets[1:] - 1
    code_points = np.frombuffer(
        "".join(f"{text} " for text in texts).encode("utf-32-le"), "<u4"
    ) + np.uint64(1)
    code_points[sentinel_indices] = 0
    positions = np.arange(len(code_points)) - np.repeat(offsets[:-1], padded_lengths)

    base = np.uint64(_HASH_BASE)
    terms = (
        code_points
        * np.cumprod(np.full(padded_lengths.max(initial=1), base))[positions]
    )
    prefix_hashes = np.cumsum(terms) - terms
    prefix_hashes -= np.repeat(prefix_hashes[offsets[:-1]], padded_lengths)
    full_hashes = np.repeat(prefix_hashes[sentinel_indices], padded_lengths)

    position_terms = positions.astype(np.uint64) * np.uint64(_POSITION_MULTIPLIER)
    insertion_hashes = (
        prefix_hashes + (full_hashes - prefix_hashes) * base + position_terms
    )
    substitution_hashes = full_hashes - terms + position_terms
    # Drop the substitution hash at each sentinel, where there is no character to replace.
    hashes = np.delete(
        np.column_stack([insertion_hashes, substitution_hashes]).ravel(),
        2 * sentinel_indices + 1,
    )
    return pa.ListArray.from_arrays(
        2 * offsets - np.arange(len(offsets)), hashes.view(np.int64)
    )
