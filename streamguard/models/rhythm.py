"""Per-visitor access timing features for the abuse models."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    greatest,
    lit,
    log,
    sqrt,
    try_divide,
    when,
    zeroifnull,
)

from streamguard.functions.time import to_micros
from streamguard.operators.ordered import aggregate_gaps_by_block
from streamguard.settings import SESSION_GAP, VISITOR_KEYS, RateLimit

ACTIVITY_FEATURES = ("volume", "peak", "density", "visits", "pause", "irregularity")


def build_activity_features(
    accesses: DataFrame, rate_limit: RateLimit = RateLimit()
) -> DataFrame:
    """Compute each visitor's log-scaled `ACTIVITY_FEATURES` and whether they ever hit the rate limit (`over_limit`).

    `volume` counts accesses and `visits` counts sessions. `peak` and `density` are the maximum and mean accesses per
    active window. `pause` and `irregularity` are the mean and standard deviation of the log gaps within sessions, or
    null if there are too few gaps. They help identify bots, which tend to be fast or unusually regular.
    """
    intra_block_pause = _log_pause("gap")
    inter_block_pause = _log_pause("gap_before")
    block_aggs = [
        F.sum("copies").alias("accesses"),
        count(intra_block_pause).alias("pauses"),
        F.sum(intra_block_pause).alias("total"),
        F.sum(intra_block_pause * intra_block_pause).alias("squares"),
    ]
    pause_count = F.sum("pauses") + count(inter_block_pause)

    def average_over_pauses(block_sum_col: str, inter_block_value: Column) -> Column:
        return try_divide(
            F.sum(zeroifnull(block_sum_col) + zeroifnull(inter_block_value)),
            pause_count,
        )

    mean_pause = average_over_pauses("total", inter_block_pause)
    variance = greatest(
        average_over_pauses("squares", inter_block_pause * inter_block_pause)
        - mean_pause * mean_pause,
        lit(0.0),
    )
    return (
        aggregate_gaps_by_block(
            accesses, VISITOR_KEYS, "ts", rate_limit.window, block_aggs
        )
        .groupBy(*VISITOR_KEYS)
        .agg(
            log(F.sum("accesses")).alias("volume"),
            log(F.max("accesses")).alias("peak"),
            log(avg("accesses")).alias("density"),
            log(count_if(inter_block_pause.isNull())).alias("visits"),
            mean_pause.alias("pause"),
            when(pause_count > 1, sqrt(variance)).alias("irregularity"),
            (F.max("accesses") >= rate_limit.limit).alias("over_limit"),
        )
    )


def _log_pause(gap_col: str) -> Column:
    """Return the log of the gap in seconds, or null for a gap between sessions."""
    return log(when(col(gap_col) <= to_micros(SESSION_GAP), col(gap_col)) / 1e6)
