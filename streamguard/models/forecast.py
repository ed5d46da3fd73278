"""Forecast each product's attention score one window ahead."""

from datetime import timedelta
from itertools import product

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    get,
    greatest,
    inline,
    lit,
    map_from_entries,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    timestamp_micros,
    transform,
    try_element_at,
    unix_micros,
    when,
    zeroifnull,
)

from streamguard.cluster import checkpoint
from streamguard.functions.numbers import finite_or_null
from streamguard.functions.time import floor_to_multiple, to_micros, window_start
from streamguard.settings import TREND_WINDOW

# Grid search candidates, as (baseline level weight, previous window weight) pairs.
_BLEND_WEIGHT_GRID = tuple(
    product((1.0, 0.9, 1.1, 0.75, 0.5, 0.0), (0.0, 0.1, 0.25, 0.5, 1.0))
)


def backtest(
    records: DataFrame,
    window_duration: timedelta = TREND_WINDOW,
    test_windows: int = 4,
    lookback: int = 24,
) -> DataFrame:
    """Return each product's `actual` score and `forecast` for the latest `test_windows` arrival-time windows.

    Scores are spiky and sparse: promotions are short-lived, and most products have no activity in most windows. The
    forecast therefore blends the median of the preceding `lookback` windows, which is robust to spikes, with the
    previous window. The blend weights minimise the absolute error over all windows before the test period.
    Only products seen before the test period are forecast.
    """
    window_micros = to_micros(window_duration)
    time_range = Observation()
    window = unix_micros(window_start("arrived_at", window_duration)).alias("window")
    aggregated = records.groupBy("product_id", window).agg(
        F.sum("score").alias("score")
    )
    window_scores = checkpoint(
        aggregated.observe(
            time_range, F.min("window").alias("first"), F.max("window").alias("last")
        )
    )
    first_window, last_window = (
        time_range.get[bound] or 0 for bound in ("first", "last")
    )
    test_start = last_window - (test_windows - 1) * window_micros
    lookback_micros = lookback * window_micros
    score_entry = struct("window", "score")

    # Split history into buckets of one lookback period. Each holds its own scores and those of the previous bucket.
    bucket_start = floor_to_multiple(col("window"), lookback_micros)
    train_series = (
        window_scores.filter(col("window") < test_start)
        .withColumn(
            "start", explode(array(bucket_start, bucket_start + lookback_micros))
        )
        .groupBy("product_id", "start")
        .agg(map_from_entries(collect_list(score_entry)).alias("scores"))
    )
    train_df = _build_backtest_examples(
        train_series, lookback, window_micros, lookback_micros, first_window
    ).filter(col("window") < test_start)
    errors = train_df.agg(
        *(
            F.sum(finite_or_null(F.abs(_blend_forecast(*weights) - col("actual"))))
            for weights in _BLEND_WEIGHT_GRID
        )
    ).first()
    best_weights = min(
        zip(errors, _BLEND_WEIGHT_GRID), key=lambda candidate: candidate[0] or 0.0
    )[1]

    recent_scores = collect_list(
        when(col("window") >= test_start - lookback_micros, score_entry)
    )
    test_series = (
        window_scores.groupBy("product_id")
        .agg(
            F.min("window").alias("since"),
            map_from_entries(recent_scores).alias("scores"),
        )
        .filter(col("since") < test_start)
        .withColumn("start", lit(test_start).cast("bigint"))
    )
    return _build_backtest_examples(
        test_series, test_windows, window_micros, lookback_micros, first_window
    ).select(
        "product_id",
        timestamp_micros("window").alias("window_start"),
        "actual",
        _blend_forecast(*best_weights).alias("forecast"),
    )


def _build_backtest_examples(
    series: DataFrame,
    num_windows: int,
    window_micros: int,
    lookback_micros: int,
    first_window: int,
) -> DataFrame:
    """Expand each series into `num_windows` windows from `start`, with `actual`, `previous` and the median `level`."""
    window = col("window")
    past_windows = sequence(
        greatest(window - lookback_micros, lit(first_window)),
        window - window_micros,
        lit(window_micros),
    )
    median = get(
        sort_array(transform(past_windows, _score_at_window)),
        shiftright(size(past_windows) - 1, 1),
    )
    # If fewer than half of the windows have a score, the median is zero.
    level = when(2 * size("scores") >= size(past_windows), median).otherwise(0.0)
    example = struct(
        _score_at_window(window).alias("actual"),
        _score_at_window(window - window_micros).alias("previous"),
        level.alias("level"),
    )
    return (
        series.withColumn(
            "window",
            explode(
                sequence(
                    "start",
                    col("start") + (num_windows - 1) * window_micros,
                    lit(window_micros),
                )
            ),
        )
        .filter(window > first_window)
        .select("product_id", "window", inline(array(example)))
    )


def _score_at_window(window: Column) -> Column:
    return zeroifnull(try_element_at("scores", window))


def _blend_forecast(level_weight: float, previous_weight: float) -> Column:
    return greatest(
        finite_or_null(col("level") * level_weight + col("previous") * previous_weight),
        lit(0.0),
    )
