"""Product attention per Spark micro-batch, with keyed state that expires on processing time.

Only Spark's state timeouts fire while a topic is idle, so unlike the tick-driven jobs, this one uses a Python UDF.
Each call costs milliseconds, so state is keyed by a hash bucket of products. Each product has its own aggregates and
deadline within the bucket, and the bucket's timeout is the earliest deadline. Timestamps are passed to and from Python
as epoch milliseconds, because pandas timestamps overflow in the year 2262.
"""

import sys
from collections.abc import Iterable, Iterator
from datetime import timedelta
from functools import partial
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, timestamp_millis, unix_millis, xxhash64
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from streamguard.functions.time import to_millis
from streamguard.operators.parsing import parse_messages
from streamguard.settings import ExpiryPolicy, ScoreWeights
from streamguard.sinks import Sink
from streamguard.streaming.runtime import (
    NO_DATA_BATCHES_KEY,
    Job,
    OutputSpec,
    StreamOptions,
    start,
)

# Serialize this module's code into task closures so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

IDLE_EXPIRY = ExpiryPolicy(timedelta(seconds=30), renew=True)

# Changing this breaks existing checkpoints: products would hash to buckets that do not hold their state.
_NUM_BUCKETS = 512

_SUMS_SCHEMA = "product_id string, score double, time bigint"
_STATE_SCHEMA = "products binary"
_UPDATE_SCHEMA = "product_id string, tick bigint, now_data double, avg_data double, first_time bigint, expired boolean"

_SUMS_ARROW_SCHEMA = pa.schema(
    {"product_id": pa.string(), "score": pa.float64(), "time": pa.int64()}
)

# Bucket state is an Arrow IPC stream with this schema. Products that never expire have the deadline `_NO_DEADLINE`.
_PRODUCT_STATE_ARROW_SCHEMA = pa.schema(
    {
        "product_id": pa.string(),
        "avg_data": pa.float64(),
        "first_time": pa.int64(),
        "deadline": pa.float64(),
    }
)
_NO_DEADLINE = np.inf

# `Job.wait_for_empty_state` needs the state row count, which RocksDB can be configured not to track.
_TRACK_STATE_ROWS_CONF = {
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "true"
}

# Number of Arrow batches a task aggregates at once: one million records at Spark's default batch size.
_BATCHES_PER_SUM = 100


def start_wall_clock(
    messages: DataFrame,
    updates: Sink,
    options: StreamOptions,
    expiry: ExpiryPolicy = IDLE_EXPIRY,
    weights: ScoreWeights = ScoreWeights(),
) -> Job:
    """Write rows matching `attention.UPDATE_SCHEMA`, with the micro-batch's processing time as `tick`.

    Records are pre-aggregated map-side, so the state update for a hot product key receives one row per task.
    """
    parsed = parse_messages(messages, weights)
    update_fn = partial(_update_bucket_state, to_millis(expiry.timeout), expiry.renew)
    state_updates = (
        options.valid_rows(parsed)
        .select("product_id", "score", unix_millis("event_time").alias("time"))
        .mapInArrow(_preaggregate_partition, _SUMS_SCHEMA)
        .withColumn("bucket", pmod(xxhash64("product_id"), lit(_NUM_BUCKETS)))
        .groupBy("bucket")
        .applyInPandasWithState(
            update_fn,
            _UPDATE_SCHEMA,
            _STATE_SCHEMA,
            "update",
            GroupStateTimeout.ProcessingTimeTimeout,
        )
        .withColumns({name: timestamp_millis(name) for name in ("tick", "first_time")})
    )
    # Spark runs no-data batches indefinitely to check processing-time timeouts, so a run-once job must disable them.
    settings = {
        NO_DATA_BATCHES_KEY: "false" if options.trigger is None else "true",
        **_TRACK_STATE_ROWS_CONF,
    }
    return start(
        options,
        OutputSpec("attention", state_updates, updates, "update", settings),
        parsed,
    )


def _preaggregate_partition(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    while batch_group := list(islice(batches, _BATCHES_PER_SUM)):
        yield from _sum_by_product(pa.Table.from_batches(batch_group)).to_batches()


def _sum_by_product(table: pa.Table) -> pa.Table:
    sums = table.group_by("product_id", use_threads=False).aggregate(
        [("score", "sum"), ("time", "min")]
    )
    return sums.select(["product_id", "score_sum", "time_min"]).rename_columns(
        _SUMS_ARROW_SCHEMA.names
    )


def _update_bucket_state(
    timeout: int,
    renew: bool,
    key: tuple,
    chunks: Iterable[pd.DataFrame],
    state: GroupState,
) -> Iterator[pd.DataFrame]:
    """Update a bucket's products that have records in this batch, and expire idle products past their deadline."""
    batch_time = state.getCurrentProcessingTimeMs()
    sums = _sum_by_product(
        pa.concat_tables(_to_arrow(chunk, _SUMS_ARROW_SCHEMA) for chunk in chunks)
    )
    joined = _load_state(state).join(
        sums, "product_id", join_type="full outer", use_threads=False
    )
    # Nulls from the outer join become NaN. Doubles represent epoch milliseconds exactly, far beyond the year 9999.
    columns = {name: joined[name].to_numpy() for name in joined.column_names}
    is_new = np.isnan(columns["deadline"])
    is_idle = np.isnan(columns["time"])

    batch_scores = np.where(is_idle, 0.0, columns["score"])
    next_state = {
        "product_id": columns["product_id"],
        "avg_data": np.where(is_new, 0.0, columns["avg_data"]) + batch_scores,
        "first_time": np.where(is_new, columns["time"], columns["first_time"]).astype(
            np.int64
        ),
        "deadline": np.select(
            [is_idle, is_new | renew],
            [columns["deadline"], batch_time + timeout],
            _NO_DEADLINE,
        ),
    }
    is_expired = next_state["deadline"] < batch_time
    _save_state(
        state, {name: values[~is_expired] for name, values in next_state.items()}
    )

    updates = {
        "product_id": next_state["product_id"],
        "tick": np.full(len(joined), batch_time),
        "now_data": batch_scores,
        "avg_data": np.where(is_expired, 0.0, next_state["avg_data"]),
        "first_time": np.where(is_expired, None, next_state["first_time"]),
        "expired": is_expired,
    }
    # Spark pads the result with an object-dtype frame, and pandas warns when that is concatenated with typed columns.
    yield pd.DataFrame(
        {name: values[is_expired | ~is_idle] for name, values in updates.items()},
        dtype=object,
    )


def _load_state(state: GroupState) -> pa.Table:
    return (
        pa.ipc.open_stream(state.get[0]).read_all()
        if state.exists
        else _PRODUCT_STATE_ARROW_SCHEMA.empty_table()
    )


def _save_state(state: GroupState, products: dict[str, np.ndarray]) -> None:
    if not len(products["product_id"]):
        state.remove()
        return
    buffer = pa.BufferOutputStream()
    with pa.ipc.new_stream(buffer, _PRODUCT_STATE_ARROW_SCHEMA) as writer:
        writer.write_table(_to_arrow(products, _PRODUCT_STATE_ARROW_SCHEMA))
    state.update((buffer.getvalue().to_pybytes(),))
    # Spark clears the timeout on every call, so it must be set again or it never fires.
    if (earliest_deadline := products["deadline"].min()) < _NO_DEADLINE:
        state.setTimeoutDuration(
            max(1, int(earliest_deadline) - state.getCurrentProcessingTimeMs())
        )


def _to_arrow(
    columns: pd.DataFrame | dict[str, np.ndarray], schema: pa.Schema
) -> pa.Table:
    """Convert to an Arrow table via NumPy, because Arrow treats pandas NaN as null and would exclude it from sums."""
    return pa.table({name: np.asarray(columns[name]) for name in schema.names}, schema)
