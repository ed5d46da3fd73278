"""Per-product cumulative attention state, updated and expired in ticks (fixed arrival-time intervals).

Ticks act as logical batches, and the latest tick across all products as the clock, so results do not depend on
micro-batch boundaries. Records are pre-aggregated per product and tick before the shuffle, and window functions do
the rest: a hot product with a third of all records causes no task skew, and no rows are serialized to Python.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count_if,
    explode,
    first,
    greatest,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    unix_micros,
    when,
)

from streamguard.cluster import cached
from streamguard.functions.time import timestamp_literal, shift_timestamp, window_start
from streamguard.settings import TICK_INTERVAL, ExpiryPolicy
from streamguard.sinks.upserts import UpsertTable

# `now_data` sums a state's last tick and `avg_data` all its ticks; `first_time` is its first tick's earliest event time.
_STATE_COLUMNS = (
    "product_id",
    "first_tick",
    "last_tick",
    "now_data",
    "avg_data",
    "first_time",
)

# Each update is a state after one tick, either emitted now (`reported`) or buffered until the tick is complete (`held`).
# A final update marked `ended` deletes the product. An idle product is only rechecked once the clock passes `due`.
_STATE_UPDATE_SCHEMA = (
    "product_id string, first_tick timestamp, last_tick timestamp, now_data double, avg_data double, "
    "first_time timestamp, reported boolean, held boolean, ended boolean, due timestamp"
)


class AttentionStateStore:
    """Attention state for all products, stored in a table at `path`.

    Each batch reads and writes only the products it contains and those that became due since the previous batch.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = UpsertTable(
            spark,
            path,
            _STATE_UPDATE_SCHEMA,
            ["product_id"],
            ["last_tick"],
            removed=col("ended"),
        )
        self._clock: int | None = None

    def version(self) -> int | None:
        """Return the latest committed version."""
        return self._table.version()

    def advance(
        self,
        records: DataFrame,
        version: int,
        expiry: ExpiryPolicy,
        complete_ticks: bool = False,
    ) -> DataFrame:
        """Apply a batch and return one row per state and tick, plus an `expired` row for each state that expires.

        A tick that spans two batches is emitted again with its full totals; with `complete_ticks`, the latest tick is
        buffered instead. A record that arrives after a later tick of its product, e.g. when topic partitions are
        consumed unevenly, counts towards that later tick. Retrying a `version` returns its original result.
        """
        if self.version() != version:
            aggregates = F.sum("score").alias("score"), F.min("event_time").alias(
                "earliest"
            )
            ticks = records.groupBy(
                "product_id", window_start("arrived_at", TICK_INTERVAL).alias("tick")
            ).agg(*aggregates)
            with cached(ticks):
                self._append(ticks, version, expiry, complete_ticks)
        return self._reports(version)

    def release_held(self, version: int, expiry: ExpiryPolicy) -> DataFrame:
        """Flush and return the updates buffered by `advance` once the input has ended."""
        if self.version() != version:
            candidates = self._table.entries().filter(
                col("held") & (col("due") == self._clock_before(version))
            )
            held_updates = self._table.rows_of(candidates, version).filter("held")
            overrides = {
                "reported": lit(True),
                "held": lit(False),
                "due": _expiry_time(expiry),
            }
            self._table.append(held_updates.withColumns(overrides), version)
        return self._reports(version)

    def alive(self) -> DataFrame:
        """Return the states still active after the last batch, with the same columns as `advance`."""
        return self._table.read().select(*_STATE_COLUMNS, lit(False).alias("expired"))

    def _append(
        self, ticks: DataFrame, version: int, expiry: ExpiryPolicy, complete_ticks: bool
    ) -> None:
        previous_clock = self._clock_before(version)
        clock_micros = ticks.agg(
            unix_micros(greatest(F.max("tick"), previous_clock))
        ).first()[0]
        now = timestamp_literal(clock_micros)
        due_states = self._table.entries(version).filter(
            (col("due") >= previous_clock) & (col("due") < now)
        )
        previous_states = self._table.rows_of(
            ticks.select("product_id").union(due_states.select("product_id")), version
        )

        is_held = col("changed") & (col("last_tick") == now) & lit(complete_ticks)
        is_expired = (_expiry_time(expiry) < coalesce("next_tick", now)).eqNullSafe(
            True
        )
        updates = _accumulate_states(
            _build_tick_states(ticks, previous_states), expiry
        ).select(
            *_STATE_COLUMNS,
            (col("changed") & ~is_held).alias("reported"),
            is_held.alias("held"),
            is_expired.alias("ended"),
            when(is_held, now)
            .when(isnull("next_tick") & ~is_expired, _expiry_time(expiry))
            .alias("due"),
        )
        self._table.append(updates, version)
        self._clock = clock_micros

    def _clock_before(self, version: int) -> Column:
        """Return the latest tick so far. Its states cannot have expired, so a restart recovers it from the table."""
        if self._clock is None and version:
            self._clock = (
                self._table.entries(version)
                .agg(unix_micros(F.max("last_tick")))
                .first()[0]
            )
        return timestamp_literal(self._clock)

    def _reports(self, version: int) -> DataFrame:
        expired_flag = explode(
            array(when(col("reported"), False), when(col("ended"), True))
        )
        return (
            self._table.changes(version)
            .select(*_STATE_COLUMNS, expired_flag.alias("expired"))
            .filter(isnotnull("expired"))
        )


def _expiry_time(expiry: ExpiryPolicy) -> Column:
    """Return when a state expires if its product stays idle. Without `renew`, only single-tick states expire."""
    can_expire = lit(expiry.renew) | (col("first_tick") == col("last_tick"))
    return when(can_expire, shift_timestamp("last_tick", expiry.timeout))


def _build_tick_states(ticks: DataFrame, previous_states: DataFrame) -> DataFrame:
    """Build one state row per product and tick, merging ticks up to a previous state's `last_tick` into that state."""
    past_first_tick = col("first_tick") < col("last_tick")
    return (
        ticks.unionByName(previous_states, allowMissingColumns=True)
        .withColumn(
            "last_tick",
            greatest("tick", F.max("last_tick").over(Window.partitionBy("product_id"))),
        )
        .groupBy("product_id", "last_tick")
        .agg(
            F.min(coalesce("first_tick", "last_tick")).alias("first_tick"),
            F.sum(coalesce("now_data", "score")).alias("now_data"),
            F.sum(coalesce("avg_data", "score")).alias("avg_data"),
            coalesce(
                F.min(when(past_first_tick, col("first_time"))),
                F.min(coalesce("first_time", "earliest")),
            ).alias("first_time"),
            bool_or(isnotnull("tick") | col("held")).alias("changed"),
        )
    )


def _accumulate_states(tick_states: DataFrame, expiry: ExpiryPolicy) -> DataFrame:
    """Sessionize each product's ticks into states and compute running totals within each state."""
    product_window = Window.partitionBy("product_id").orderBy("last_tick")
    state_window = Window.partitionBy("product_id", "state_no").orderBy("last_tick")
    within_timeout = col("last_tick") <= shift_timestamp(
        lag("last_tick").over(product_window), expiry.timeout
    )
    flagged = tick_states.withColumn(
        "goes_on",
        within_timeout.eqNullSafe(True) | (col("first_tick") < col("last_tick")),
    )
    if not expiry.renew:
        # Once a state continues past its first tick, it never expires.
        flagged = flagged.withColumn("goes_on", bool_or("goes_on").over(product_window))
    sessionized = flagged.withColumns(
        {
            "state_no": count_if(~col("goes_on")).over(product_window),
            "next_tick": lead("last_tick").over(product_window),
        }
    )
    return sessionized.select(
        "product_id",
        first("first_tick").over(state_window).alias("first_tick"),
        "last_tick",
        "now_data",
        F.sum("avg_data").over(state_window).alias("avg_data"),
        first("first_time").over(state_window).alias("first_time"),
        "changed",
        "next_tick",
    )
