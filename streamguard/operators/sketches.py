"""Probabilistic sketches represented as DataFrames, so they can be built, stored and probed in parallel."""

import math
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    call_function,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from streamguard.operators.joins import lookup_join, measure_size

# A block of the Bloom filter has eight 64-bit words, and a value sets one bit in each.
_BLOOM_WORD_COLUMNS = tuple(f"word_{index}" for index in range(8))


@dataclass(frozen=True)
class CountMinSketch:
    """A count-min sketch (Cormode and Muthukrishnan, 2005): a table of `depth` * `width` counters.

    It never underestimates. The probability of overestimating by more than e / `width` of the total count is at
    most exp(-`depth`).
    """

    width: int = 1 << 15
    depth: int = 5

    def build(self, counts: DataFrame, item_col: str, count_col: str) -> DataFrame:
        """Build a sketch with columns `cell` and `counter` from per-item counts."""
        return (
            counts.select(self._cells(item_col), count_col)
            .groupBy("cell")
            .agg(F.sum(count_col).alias("counter"))
        )

    def merge(self, *sketches: DataFrame) -> DataFrame:
        """Merge sketches by summing their counters per cell."""
        return (
            reduce(DataFrame.unionByName, sketches)
            .groupBy("cell")
            .agg(F.sum("counter").alias("counter"))
        )

    def total(self, sketch: DataFrame) -> Column:
        """Return a sketch's exact total count, which is the sum of any one row of its counter matrix."""
        return sketch.filter(col("cell") < self.width).agg(F.sum("counter")).scalar()

    def estimate(
        self, sketch: DataFrame, items: DataFrame, item_col: str, count_col: str
    ) -> DataFrame:
        """Return each distinct item with its estimated count in `count_col`."""
        counters_df = lookup_join(
            items.select(item_col, self._cells(item_col)),
            measure_size(sketch),
            "cell",
            "left",
            costly=True,
        )
        return counters_df.groupBy(item_col).agg(
            F.min(coalesce("counter", lit(0))).alias(count_col)
        )

    def _cells(self, item_col: str) -> Column:
        cells = (
            pmod(xxhash64(lit(row), item_col), self.width) + row * self.width
            for row in range(self.depth)
        )
        return explode(array(*cells)).alias("cell")


def bloom_build(
    df: DataFrame, column: str, capacity: int, values_per_block: int = 30
) -> DataFrame:
    """Build a blocked Bloom filter (Putze, Sanders and Singler, 2007) for up to `capacity` distinct values.

    The filter has one 72-byte row per block. At 30 values per block, the false positive rate is about 0.1%.
    """
    num_blocks = lit(max(1, math.ceil(capacity / values_per_block))).cast("bigint")
    words = (
        bit_or(mask).alias(word) for word, mask in _bloom_bit_masks(column).items()
    )
    return (
        df.groupBy(_bloom_block(column, num_blocks))
        .agg(*words)
        .withColumn("blocks", num_blocks)
    )


def probe_bloom_filter(
    bloom_df: DataFrame, df: DataFrame, column: str, output_col: str
) -> DataFrame:
    """Add a boolean `output_col` that is false where `column` is definitely not in the filter."""
    first_block = bloom_df.select("blocks").first()
    keyed_df = df.select(
        "*", _bloom_block(column, lit(first_block.blocks if first_block else 1))
    )
    all_bits_set = reduce(
        and_,
        (
            col(word).bitwiseAND(mask) != 0
            for word, mask in _bloom_bit_masks(column).items()
        ),
    )
    joined_df = lookup_join(
        keyed_df, measure_size(bloom_df.drop("blocks")), "block", "left", costly=True
    )
    return joined_df.select(
        *df.columns, all_bits_set.eqNullSafe(True).alias(output_col)
    )


def _bloom_block(column: str, num_blocks: Column) -> Column:
    return pmod(xxhash64(lit("block"), column), num_blocks).alias("block")


def _bloom_bit_masks(column: str) -> dict[str, Column]:
    # Each word's bit position comes from a different 6-bit segment of the same hash.
    value_hash = xxhash64(lit("bits"), column)
    one = lit(1).cast("bigint")
    return {
        word: call_function(
            "shiftleft",
            one,
            shiftright(value_hash, 6 * index).bitwiseAND(63).cast("int"),
        )
        for index, word in enumerate(_BLOOM_WORD_COLUMNS)
    }
