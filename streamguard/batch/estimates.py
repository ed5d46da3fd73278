"""Approximate metrics from bounded-size sketches, for data where exact computation is too expensive."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    struct,
    xxhash64,
)

from streamguard.functions.time import window_start
from streamguard.operators.screening import flag_denylisted
from streamguard.settings import VISITOR_KEYS

GRAINS = {
    "30s": timedelta(seconds=30),
    "hour": timedelta(hours=1),
    "day": timedelta(days=1),
}

# 2**14 HyperLogLog registers take 8 KB and have a standard error of 0.8%.
_REGISTER_BITS = 14


def build_visitor_sketches(
    accesses: DataFrame, entries: DataFrame, window_duration: timedelta = GRAINS["30s"]
) -> DataFrame:
    """Compute the access count and a mergeable HyperLogLog `sketch` of visitors per window and denylist status."""
    visitor_hash = xxhash64(*VISITOR_KEYS)
    return (
        flag_denylisted(accesses, entries)
        .groupBy(window_start("ts", window_duration).alias("window_start"), "listed")
        .agg(
            count("*").alias("accesses"),
            hll_sketch_agg(visitor_hash, _REGISTER_BITS).alias("sketch"),
        )
    )


def estimate_distinct_visitors(
    sketches: DataFrame, grains: Mapping[str, timedelta] = GRAINS
) -> DataFrame:
    """Roll up sketches to access counts and visitor estimates per grain. Grains must be multiples of the sketch window."""
    periods = (
        struct(
            lit(grain).alias("grain"),
            window_start("window_start", duration).alias("window_start"),
        )
        for grain, duration in grains.items()
    )
    return (
        sketches.select(inline(array(*periods)), "listed", "accesses", "sketch")
        .groupBy("grain", "window_start", "listed")
        .agg(
            F.sum("accesses").alias("accesses"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("visitors"),
        )
    )


def estimate_score_quantiles(records: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate each product's p50, p90 and p99 score, with a relative rank error of at most 1 / `accuracy`."""
    quantiles = percentile_approx("score", [0.5, 0.9, 0.99], accuracy)
    quantile_cols = (
        quantiles[index].alias(name) for index, name in enumerate(("p50", "p90", "p99"))
    )
    return records.groupBy("product_id").agg(
        count("*").alias("records"), *quantile_cols
    )
