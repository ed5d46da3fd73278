"""Self-updating denylist: visitors who reach the rate limit are added to the denylist that filters the stream."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_micros, when

from streamguard.cluster import cached, run_concurrently
from streamguard.functions.time import (
    floor_to_delivery,
    timestamp_literal,
    to_micros,
    window_start,
)
from streamguard.operators.parsing import parse_accesses
from streamguard.operators.screening import drop_denylisted
from streamguard.settings import VISITOR_KEYS, RateLimit
from streamguard.sinks import Sink
from streamguard.sinks.folders import AtomicFolder
from streamguard.sources.denylists import DenylistTable
from streamguard.streaming.runtime import Job, StreamOptions, start_foreach_batch
from streamguard.streaming.state_table import StateSnapshot, StateTable

OFFENDER_SCHEMA = "black_id bigint, black_name string, window_start timestamp, accesses bigint, delivery timestamp"
_COUNT_STATE_SCHEMA = "user_id bigint, name string, window_start timestamp, accesses bigint, ts timestamp, arrived_at timestamp"

_MIN_EPOCH_MICROS = -(2**63)


def start_feedback(
    lines: DataFrame,
    denylist: DenylistTable,
    display: Sink,
    options: StreamOptions,
    rule: RateLimit = RateLimit(),
    board: Sink | None = None,
) -> Job:
    """Drop denylisted accesses, count the rest, and append each closed window's offenders to the denylist.

    Each micro-batch is one delivery, filtered against the current denylist; entries it appends take effect from the
    next batch. `display` receives the same offenders as `OFFENDER_SCHEMA` rows. The optional `board` sink sees them
    earlier: after every batch it receives all counts at or above the limit, including those in open windows.

    A join inside a streaming plan would reuse the first batch's denylist file listing and join strategy. The join
    therefore runs per batch, and the downstream counts are stored in a state table in the checkpoint folder.
    That table holds only the windows that were open at the start of the batch.
    """
    is_breach = col("accesses") >= rule.limit
    # The window containing the maximum ts is always open, so the watermark can be derived from the counts.
    state_stats = {
        "greatest_ts": unix_micros(F.max("ts")),
        "delivery": unix_micros(F.max(floor_to_delivery())),
        "first_breach": unix_micros(F.min(when(is_breach, col("window_start")))),
    }
    counts_table = StateTable(
        lines.sparkSession,
        options.checkpoint_of("counts"),
        _COUNT_STATE_SCHEMA,
        state_stats,
    )
    receipts = AtomicFolder(lines.sparkSession, options.checkpoint_of("receipts"))
    pending_receipts = []

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The previous batch is committed and will not be retried, so its idempotency receipt can be deleted.
        if pending_receipts:
            receipts.discard(pending_receipts.pop())
        with cached(denylist.read().select("black_name")) as denied_names:
            updated_counts = _update_open_window_counts(
                drop_denylisted(batch_df, denied_names),
                counts_table.before(batch_id),
                rule,
            )
            # Commit the counts first, so a retried batch reuses them even if the denylist has changed.
            state = counts_table.commit(updated_counts, batch_id)
        last_closed = _last_closed_window_start(state, rule)
        first_breach = state.marks["first_breach"]
        offenders = (
            state.rows.filter(is_breach & (unix_micros("window_start") <= last_closed))
            .selectExpr(
                "user_id AS black_id", "name AS black_name", "window_start", "accesses"
            )
            .withColumn("delivery", timestamp_literal(state.marks["delivery"]))
        )
        writes = [partial(display, offenders, batch_id)]
        if board:
            breaches = state.rows.filter(is_breach).select(
                *VISITOR_KEYS, "window_start", "accesses"
            )
            writes.append(partial(board, breaches, batch_id))
        if first_breach is not None and first_breach <= last_closed:
            # The batch ID alone is not unique: IDs reset if the checkpoint is cleared, but the denylist keeps its receipts.
            pending_receipts.append(f"{batch_id}-{last_closed}")
            receipt = receipts.create(pending_receipts[-1])
            writes.append(
                partial(
                    denylist.append, offenders.select("black_id", "black_name"), receipt
                )
            )
        run_concurrently(batch_df.sparkSession, *writes)

    return start_foreach_batch(
        options, "offenders", parse_accesses(lines), process_batch
    )


def _update_open_window_counts(
    accesses: DataFrame, previous_state: StateSnapshot, rule: RateLimit
) -> DataFrame:
    window = window_start("ts", rule.window).alias("window_start")
    return (
        accesses.select(
            *VISITOR_KEYS, window, lit(1).alias("accesses"), "ts", "arrived_at"
        )
        .unionByName(previous_state.rows)
        .filter(
            unix_micros("window_start")
            > _last_closed_window_start(previous_state, rule)
        )
        .groupBy(*VISITOR_KEYS, "window_start")
        .agg(
            F.sum("accesses").alias("accesses"),
            F.max("ts").alias("ts"),
            F.max("arrived_at").alias("arrived_at"),
        )
    )


def _last_closed_window_start(state: StateSnapshot, rule: RateLimit) -> int:
    """Return the latest possible start of a closed window, in epoch microseconds."""
    max_ts = state.marks["greatest_ts"]
    return (
        _MIN_EPOCH_MICROS
        if max_ts is None
        else max_ts - to_micros(rule.window + rule.delay)
    )
