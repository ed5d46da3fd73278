"""Batch product attention analytics: time series, rankings, spikes, dominant senders, subtotals and running totals.

In this module, `now_data` is the score of the latest period and `avg_data` is the cumulative sum up to it. The names
follow the `now` and `avg` fields of the published messages.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    get,
    grouping_id,
    isnotnull,
    lag,
    lit,
    struct,
    try_divide,
    unix_micros,
    when,
    zeroifnull,
)

from streamguard.cluster import get_shared_dir
from streamguard.functions.time import (
    floor_to_delivery,
    timestamp_literal,
    window_start,
)
from streamguard.operators.parsing import MEASURES
from streamguard.operators.ranking import top_n_per_group
from streamguard.operators.windows import (
    aggregate_windows,
    aggregate_product_windows,
    score_aggregates,
)
from streamguard.settings import CURVE_WINDOW, TREND_WINDOW
from streamguard.sinks.folders import AtomicFolder, write_parquet
from streamguard.sinks.upserts import UpsertTable

TOTALS_SCHEMA = (
    "product_id string, last_delivery timestamp, now_data double, avg_data double, records bigint, "
    "first_time timestamp"
)

# Floating-point sums vary in their last digits with row order, so they are compared at four decimal places.
_DECIMALS = 4


def compute_score_time_series(
    records: DataFrame, window_duration: timedelta = CURVE_WINDOW
) -> DataFrame:
    """Compute each product's score per event-time window, with its running sum and running mean.

    The running aggregates operate on one row per window, so a hot product does not cause skew.
    """
    aggregates = [*score_aggregates(), F.min("event_time").alias("earliest")]
    cumulative_window = Window.partitionBy("product_id").orderBy("window_start")
    return aggregate_windows(
        records, ["product_id"], "event_time", aggregates, window_duration
    ).select(
        "product_id",
        "window_start",
        col("sum_score").alias("now_data"),
        F.sum("sum_score").over(cumulative_window).alias("avg_data"),
        (
            F.sum("sum_score").over(cumulative_window)
            / F.sum("records").over(cumulative_window)
        ).alias("mean_score"),
        F.min("earliest").over(cumulative_window).alias("first_time"),
    )


def rank_top_products(
    records: DataFrame, window_duration: timedelta = TREND_WINDOW, top_n: int = 10
) -> DataFrame:
    """Return the `top_n` products by total score in each window, breaking ties by lowest id."""
    order_by = [F.round("sum_score", _DECIMALS).desc(), "product_id"]
    top_products = top_n_per_group(
        aggregate_product_windows(records, window_duration),
        ["window_start"],
        order_by,
        top_n,
    )
    return top_products.select(
        "window_start", "place", "product_id", "sum_score", "records"
    )


def detect_score_spikes(
    records: DataFrame, window_duration: timedelta = TREND_WINDOW, factor: int = 3
) -> DataFrame:
    """Find windows where a product's score is at least `factor` times its positive score in the preceding window."""
    product_window = Window.partitionBy("product_id").orderBy("window_start")
    is_adjacent = lag("window_end").over(product_window) == col("window_start")
    current = col("sum_score")
    previous = col("previous_score")
    # Compare as decimals so that 0.3 is exactly three times 0.1. Fall back to doubles on decimal overflow.
    is_spike_decimal = (
        current.try_cast("decimal(27, 4)")
        >= previous.try_cast("decimal(27, 4)") * factor
    )
    return (
        aggregate_product_windows(records, window_duration)
        .withColumn("sum_score", F.round(current, _DECIMALS))
        .withColumn(
            "previous_score", when(is_adjacent, lag(current).over(product_window))
        )
        .filter(
            (previous > 0) & coalesce(is_spike_decimal, current >= previous * factor)
        )
        .select(
            "product_id",
            "window_start",
            current,
            previous,
            try_divide(current, previous).alias("growth"),
        )
    )


def detect_dominant_senders(
    records: DataFrame, window_duration: timedelta = TREND_WINDOW, min_records: int = 10
) -> DataFrame:
    """Find windows where one sender accounts for over half of a product's records, and at least `min_records`."""
    per_sender = aggregate_windows(
        records,
        ["product_id", "sender"],
        "event_time",
        score_aggregates(),
        window_duration,
    )
    is_candidate = isnotnull("sender") & (col("records") >= min_records)
    top_sender = F.max(when(is_candidate, struct("records", "sender", "sum_score")))
    return (
        per_sender.groupBy("window_start", "product_id")
        .agg(top_sender.alias("top"), F.sum("records").alias("total"))
        .withColumn("share", col("top.records") / col("total"))
        .filter(col("share") > 0.5)
        .select(
            "window_start",
            "product_id",
            "top.sender",
            "top.records",
            "top.sum_score",
            "share",
        )
    )


def build_attention_cube(records: DataFrame) -> DataFrame:
    """Compute sums, purchase rate and distinct senders per product and hour, per product, per hour and overall.

    Records are pre-aggregated by product, hour and sender, so the cube expands only the aggregated rows.
    """
    sum_cols = [*MEASURES, "sum_score"]
    per_sender = (
        records.withColumnRenamed("score", "sum_score")
        .groupBy(
            "product_id",
            window_start("event_time", timedelta(hours=1)).alias("hour_start"),
            "sender",
        )
        .agg(
            count("*").alias("records"),
            count_if(col("bought") > 0).alias("purchases"),
            *(F.sum(name).alias(name) for name in sum_cols),
        )
    )
    grain = get(
        lit(["product_hour", "product", "hour", "total"]), grouping_id().cast("int")
    )
    report = per_sender.cube("product_id", "hour_start").agg(
        F.sum("records").alias("records"),
        *(F.sum(name).alias(name) for name in sum_cols),
        (F.sum("purchases") / F.sum("records")).alias("buy_share"),
        count_distinct("sender").alias("senders"),
        grain.alias("grain"),
    )
    return report.select("grain", *report.columns[:-1])


class RunningTotals:
    """An incrementally updated `TOTALS_SCHEMA` table. Each delivery reads and upserts only its own products.

    Each row also stores its totals from before its last delivery, so reloading that delivery replaces its
    contribution. The reload is idempotent if the delivery is unchanged, and picks up any rows added since.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._table = UpsertTable(
            spark,
            path,
            f"{TOTALS_SCHEMA}, earlier_data double, earlier_records bigint",
            ["product_id"],
        )

    def read(self) -> DataFrame:
        """Return the current totals."""
        return self._table.read().drop("earlier_data", "earlier_records")

    def load(self, records: DataFrame) -> None:
        """Upsert the last loaded delivery of `records` and all later ones, oldest first. Older ones are not read."""
        version = self._table.version()
        if version is not None:
            last_delivery_micros = (
                self._table.changes(version)
                .select(unix_micros("last_delivery"))
                .first()[0]
            )
            records = records.filter(
                col("arrived_at") >= timestamp_literal(last_delivery_micros)
            )
        increments = records.groupBy(
            "product_id", unix_micros(floor_to_delivery()).alias("start")
        ).agg(
            F.sum("score").alias("score"),
            count("*").alias("count"),
            F.min("event_time").alias("earliest"),
        )
        shared_dir = AtomicFolder(self._spark, get_shared_dir(self._spark))
        with shared_dir.scratch() as scratch_name:
            staging_dir = AtomicFolder(self._spark, shared_dir.child(scratch_name))
            write_parquet(
                increments.hint("rebalance", "start"), staging_dir.path, ["start"]
            )
            reader = self._spark.read.schema(increments.drop("start").schema)
            for next_version, start in enumerate(
                staging_dir.numbers("start"), 0 if version is None else version + 1
            ):
                delivery = reader.parquet(staging_dir.child(f"start={start}"))
                self._table.append(
                    _compute_updated_totals(
                        self._table.rows_of(delivery, next_version), delivery, start
                    ),
                    next_version,
                )


def _compute_updated_totals(
    current_totals: DataFrame, delivery: DataFrame, start_micros: int
) -> DataFrame:
    is_reload = col("last_delivery") == timestamp_literal(start_micros)
    prior_score = zeroifnull(
        when(is_reload, col("earlier_data")).otherwise(col("avg_data"))
    )
    prior_count = zeroifnull(
        when(is_reload, col("earlier_records")).otherwise(col("records"))
    )
    return delivery.join(current_totals.hint("merge"), "product_id", "left").select(
        "product_id",
        timestamp_literal(start_micros).alias("last_delivery"),
        col("score").alias("now_data"),
        (prior_score + col("score")).alias("avg_data"),
        (prior_count + col("count")).alias("records"),
        when(prior_count > 0, col("first_time"))
        .otherwise(col("earliest"))
        .alias("first_time"),
        prior_score.alias("earlier_data"),
        prior_count.alias("earlier_records"),
    )
