"""Low-overhead shuffling of large numbers of hashed keys.

A key's upper 32 bits select its bucket, and its lower 32 bits are its tag within that bucket. Each task packs its data
for a bucket into one row, and `groupBy("bucket")` collects those rows. Keys with the same bucket and tag collide, so
use this only where a false positive affects performance but not correctness.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from streamguard.llm.arrays import (
    from_binary,
    concat_ranges,
    find_run_offsets,
    to_binary,
)

_KEYS_PER_BUCKET = 1 << 19


def choose_bucket_count(spark: SparkSession, num_keys: int) -> int:
    """Choose enough buckets for `num_keys` keys to keep each bucket small and all tasks busy."""
    return max(
        num_keys // _KEYS_PER_BUCKET,
        2 * int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def compute_bucket_addresses(keys: np.ndarray, num_buckets: int) -> np.ndarray:
    """Return each key's address, with the bucket in the upper 32 bits and the tag in the lower 32."""
    tags = keys & np.uint64(0xFFFFFFFF)
    return (keys >> 32) * np.uint64(num_buckets) >> 32 << 32 | tags


def scatter(
    targets: np.ndarray, name: str = "bucket", **columns: np.ndarray
) -> pa.RecordBatch:
    """Pack `columns` into one row of binary values per distinct target, preserving order within each target."""
    order = np.argsort(
        targets.astype(np.uint16) if _fits_16_bits(targets) else targets, kind="stable"
    )
    offsets = find_run_offsets(targets[order])
    packed = {
        column: to_binary(values[order], offsets) for column, values in columns.items()
    }
    return pa.record_batch(
        {name: targets[order[offsets[:-1]]].astype(np.int64)} | packed
    )


def gather(table: pa.Table, column: str, dtype: type) -> np.ndarray:
    """Unpack a column written by `scatter`, concatenating the values from all rows of `table`."""
    return from_binary(table[column], dtype)[0]


def rank_and_count_occurrences(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's zero-based rank among equal keys, and the total count of its key."""
    order = np.argsort(keys)
    lengths = np.diff(find_run_offsets(keys[order]))
    ranks, counts = np.empty((2, len(keys)), np.int32)
    ranks[order], counts[order] = concat_ranges(0, lengths), np.repeat(lengths, lengths)
    return ranks, counts


def _fits_16_bits(values: np.ndarray) -> bool:
    """Check whether all values fit in `uint16`, for which NumPy uses a radix sort."""
    return values.min(initial=0) >= 0 and values.max(initial=0) < 1 << 16
