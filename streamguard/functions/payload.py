"""Keyed JSON message payloads for publishing attention scores."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, concat_ws, lit, struct, to_json

from streamguard.functions.time import shift_timestamp, format_utc


def build_attention_message(
    window_duration: timedelta, avg: str, now: str
) -> dict[str, Column]:
    """Build the `msg_key` and `msg_value` columns from `product_id`, `window_start` and the given `window_duration`.

    The key is `{"window":"[START, END]","key":"PRODUCT"}`, so a compacted topic retains the latest metrics
    for each window. The value repeats those fields and adds the columns `avg` and `now` as JSON strings.
    """
    bounds = format_utc("window_start"), format_utc(
        shift_timestamp("window_start", window_duration)
    )
    window = concat(lit("["), concat_ws(", ", *bounds), lit("]"))
    key_fields = [window.alias("window"), col("product_id").alias("key")]
    metric_fields = [
        col(avg).cast("string").alias("avg"),
        col(now).cast("string").alias("now"),
    ]
    return {
        "msg_key": to_json(struct(*key_fields)),
        "msg_value": to_json(struct(*key_fields, *metric_fields)),
    }
