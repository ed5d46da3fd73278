"""Joins of a large, possibly skewed DataFrame to a lookup table whose size is only known at runtime."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    DataType,
    IntegralType,
    StringType,
    StructType,
)

from streamguard.cluster import checkpoint
from streamguard.operators.ranking import heavy_hitters

# Session config key for the maximum measured size, in bytes, of a broadcast table.
BROADCAST_LIMIT_KEY = "spark.streamguard.broadcastLimit"
_DEFAULT_BROADCAST_LIMIT = 64 << 20

# Memory overhead per row and field in a join's hash table, excluding string contents.
_ROW_OVERHEAD_BYTES = 32
_FIELD_OVERHEAD_BYTES = 16

# A key is hot if it accounts for at least this fraction of the rows, so there are at most 1,000 hot keys.
_HOT_KEY_FRACTION = 0.001


@dataclass(frozen=True)
class Sized:
    """A DataFrame with measured upper bounds on its row count and in-memory size in bytes."""

    rows: DataFrame
    count: int
    size: int

    def reshaped(self, df: DataFrame) -> "Sized":
        """Reuse these bounds for `df`, a renamed, filtered, flagged or deduplicated version of the same rows."""
        return Sized(df, self.count, self.size)

    def fits_broadcast(self) -> bool:
        """Return whether the size is within the broadcast limit and the session has broadcast joins enabled."""
        conf = self.rows.sparkSession.conf
        broadcast_enabled = not conf.get(
            "spark.sql.autoBroadcastJoinThreshold"
        ).startswith("-")
        return broadcast_enabled and self.size <= int(
            conf.get(BROADCAST_LIMIT_KEY, str(_DEFAULT_BROADCAST_LIMIT))
        )


def measure_size(df: DataFrame) -> Sized:
    """Measure a DataFrame that is cheap to scan twice, such as a stored or cached table."""
    observation = Observation()
    df.observe(observation, *_size_metrics(df)).write.format("noop").mode(
        "append"
    ).save()
    return Sized(df, **observation.get)


def materialize(df: DataFrame) -> Sized:
    """Checkpoint a DataFrame that is expensive to compute, and measure it in the same pass."""
    observation = Observation()
    checkpointed_df = checkpoint(df.observe(observation, *_size_metrics(df)))
    return Sized(checkpointed_df, **observation.get)


def lookup_join(
    df: DataFrame,
    lookup: Sized,
    on: str | Sequence[str],
    how: str = "inner",
    also: Sequence[Column] = (),
    costly: bool = False,
) -> DataFrame:
    """Equi-join `df` to `lookup`, with extra join conditions in `also`; `how` is inner, left, semi or anti.

    A lookup table within the broadcast limit is broadcast, which avoids shuffling `df`. Otherwise this is a salted
    shuffle join: the rows of a hot key are spread over all partitions, and its lookup rows are replicated to each.

    Hot key detection scans `df` a second time; set `costly` to checkpoint it first if it is expensive to compute.
    Hot keys cannot be detected on a stream, so join each micro-batch separately if the lookup table may be large.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    if lookup.fits_broadcast():
        return _join(df, broadcast(lookup.rows), join_keys, how, also)

    if costly:
        df = checkpoint(df)
    num_buckets = _salt_bucket_count(df, join_keys)
    salted_df = df.withColumn("_salt", _salt(df, num_buckets))
    lookup_df = lookup.rows.distinct() if how in ("semi", "anti") else lookup.rows
    replicated_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), num_buckets - 1))
    )
    return _join(salted_df, replicated_df, [*join_keys, "_salt"], how, also).drop(
        "_salt"
    )


def _join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: list[str],
    how: str,
    also: Sequence[Column],
) -> DataFrame:
    key_aliases = {key: f"_table_{key}" for key in join_keys}
    key_conditions = [col(key) == col(alias) for key, alias in key_aliases.items()]
    return df.join(
        lookup_df.withColumnsRenamed(key_aliases), [*key_conditions, *also], how
    ).drop(*key_aliases.values())


def _salt(df: DataFrame, num_buckets: Column) -> Column:
    """Return a salt below `num_buckets` from a hash of the row, plus the partition ID to spread exact duplicates.

    The salt must be stable across task retries, so doubles, whose last digits may vary, are excluded from the hash.
    """
    stable_cols = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, (IntegralType, StringType))
    ]
    return pmod(
        F.hash(lit("salt"), *stable_cols).cast("bigint") + spark_partition_id(),
        num_buckets,
    )


def _salt_bucket_count(df: DataFrame, join_keys: list[str]) -> Column:
    key_hash = xxhash64(*join_keys)
    hot_keys = (
        []
        if df.isStreaming
        else [
            row.value
            for row in heavy_hitters(df, key_hash, _HOT_KEY_FRACTION).collect()
        ]
    )
    if not hot_keys:
        return lit(1)
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return when(key_hash.isin(hot_keys), num_partitions).otherwise(1)


def _size_metrics(df: DataFrame) -> list[Column]:
    row_size = lit(_ROW_OVERHEAD_BYTES).cast("bigint")
    for field in df.schema:
        row_size += _estimate_value_size(col(field.name), field.dataType)
    return [
        F.count("*").alias("count"),
        coalesce(F.sum(row_size), lit(0)).alias("size"),
    ]


def _estimate_value_size(value: Column, dtype: DataType) -> Column | int:
    if isinstance(dtype, StructType):
        return (
            sum(
                _estimate_value_size(value[field.name], field.dataType)
                for field in dtype
            )
            + _FIELD_OVERHEAD_BYTES
        )
    if isinstance(dtype, (StringType, BinaryType)):
        return coalesce(octet_length(value), lit(0)) + _FIELD_OVERHEAD_BYTES
    if isinstance(dtype, ArrayType) and isinstance(dtype.elementType, IntegralType):
        return (
            coalesce(array_size(value), lit(0)).cast("bigint") + 1
        ) * _FIELD_OVERHEAD_BYTES
    if isinstance(dtype, AtomicType):
        return _FIELD_OVERHEAD_BYTES
    raise TypeError(f"cannot bound the size of a column of type {dtype.simpleString()}")
