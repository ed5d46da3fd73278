"""Merge-on-read Parquet tables that support incremental updates without a full rewrite."""

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    array_join,
    collect_set,
    lit,
    max_by,
    pmod,
    struct,
    xxhash64,
)

from streamguard.operators.joins import lookup_join, measure_size
from streamguard.sinks.folders import AtomicFolder
from streamguard.sinks.tables import empty_table

_COMPACTION_FAN_IN = 8
_KEY_BUCKETS = 1024

# Merges rows from several versions, dropping obsolete ones. The flag is true if the range starts at the first version.
MergeFunction = Callable[[DataFrame, bool], DataFrame]


class CompactedLog:
    """A versioned log stored in `versions=FIRST-LAST` segments. Each row has a `version` and a bucket ID, `slot`.

    Files are sorted by `slot` to enable data skipping. Size-tiered compaction merges similarly sized segments once
    there are eight, which keeps the segment count low and write amplification logarithmic.
    Superseded segments are deleted if this instance wrote them; those from other runs are kept but ignored.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        slot: Column,
        merge_fn: MergeFunction,
    ) -> None:
        self._spark = spark
        self._folder = AtomicFolder(spark, path)
        self._schema = f"{schema}, slot int, version bigint"
        self._slot = slot.cast("int")
        self._merge = merge_fn

    def version(self) -> int | None:
        """Return the latest version number, or None if nothing has been written."""
        return next((last for _, last in self._parts(None)), None)

    def append(self, df: DataFrame, version: int) -> None:
        """Append a version idempotently and compact if needed; usable as a sink."""
        versioned_df = df.withColumns(
            {"slot": self._slot, "version": lit(version).cast("bigint")}
        )
        self._folder.publish(
            _version_folder_name(version, version),
            versioned_df.sortWithinPartitions("slot"),
        )
        self._compact(self._parts(version))

    def entries(self, before: int | None = None) -> DataFrame:
        """Read all versions, or only those below `before`, which must be at least the latest version."""
        return self._read(self._parts(before))

    def added(self, version: int) -> DataFrame:
        """Read the rows written by `version`. Pass the latest version, which is never compacted."""
        return self._read([(version, version)])

    def _parts(self, before: int | None) -> list[tuple[int, int]]:
        """Return the (first, last) version range of each segment not covered by another, newest first."""
        version_ranges = (
            map(int, name.partition("=")[2].split("-"))
            for name in self._folder.find("versions=*")
        )
        segments = []
        for first, last in sorted(
            map(tuple, version_ranges), key=lambda bounds: (-bounds[1], bounds[0])
        ):
            if before is None or last < before:
                segments.append((first, last))
                before = first
        return segments

    def _read(self, segments: Sequence[tuple[int, int]]) -> DataFrame:
        if not segments:
            return empty_table(self._spark, self._schema)
        return self._spark.read.schema(self._schema).parquet(
            *(
                self._folder.child(_version_folder_name(*segment))
                for segment in segments
            )
        )

    def _compact(self, segments: list[tuple[int, int]]) -> None:
        if len(segments) < _COMPACTION_FAN_IN:
            return
        sizes = [
            self._folder.size(_version_folder_name(*segment)) for segment in segments
        ]
        is_oversized = [
            size > 2 * cumulative_size
            for cumulative_size, size in zip(accumulate(sizes), sizes[1:])
        ]
        tier = segments[: [*is_oversized, True].index(True) + 1]
        if len(tier) >= _COMPACTION_FAN_IN:
            merged_df = self._merge(self._read(tier), tier == segments).hint(
                "rebalance", "slot"
            )
            self._folder.publish(
                _version_folder_name(tier[-1][0], tier[0][1]),
                merged_df.sortWithinPartitions("slot"),
            )
            for segment in tier:
                self._folder.discard(_version_folder_name(*segment))


class UpsertTable(CompactedLog):
    """A table that keeps the latest row per `keys`, ordered by version and then by `order`.

    Rows matching `removed` are tombstones: a key is deleted if its latest row is one.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        order: Sequence[str] = (),
        removed: Column | None = None,
    ) -> None:
        super().__init__(
            spark, path, schema, pmod(xxhash64(*keys), lit(_KEY_BUCKETS)), self._newest
        )
        self._keys = list(keys)
        self._order = order
        self._present = lit(True) if removed is None else ~removed

    def read(self) -> DataFrame:
        """Read the latest row per key, excluding deleted keys."""
        segments = self._parts(None)
        log_df = self._read(segments)
        current_df = (
            self._newest(log_df, True)
            if self._order or len(segments) > 1
            else log_df.filter(self._present)
        )
        return current_df.drop("slot", "version")

    def rows_of(self, lookup_df: DataFrame, before: int) -> DataFrame:
        """Return the latest row below version `before` for each key in `lookup_df`, reading only their buckets."""
        if not (segments := self._parts(before)):
            return self._read(segments).drop("slot", "version")
        keys_df = lookup_df.select(*self._keys)
        observed_slots = Observation()
        sized_keys = measure_size(
            keys_df.observe(
                observed_slots,
                array_join(collect_set(self._slot.cast("string")), ",").alias("all"),
            )
        )
        pruned_df = self._read(segments).filter(
            f"slot IN ({observed_slots.get['all']})" if sized_keys.count else "false"
        )
        return self._newest(
            lookup_join(pruned_df, sized_keys.reshaped(keys_df), self._keys, "semi"),
            True,
        ).drop("slot", "version")

    def changes(self, version: int) -> DataFrame:
        """Return the rows written by `version`, which must be the latest version."""
        return self.added(version).drop("slot", "version")

    def _newest(self, df: DataFrame, drop_tombstones: bool) -> DataFrame:
        payload = struct(*df.drop(*self._keys).columns)
        latest_df = df.groupBy(*self._keys).agg(
            max_by(payload, struct("version", *self._order)).alias("newest")
        )
        latest_df = latest_df.select(*self._keys, "newest.*").select(*df.columns)
        return latest_df.filter(self._present) if drop_tombstones else latest_df


def _version_folder_name(first: int, last: int) -> str:
    return f"versions={first}-{last}"
