"""Top-N rows and exact quantiles per group, and heavy hitter detection."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, count, inline, lit, when

# At this capacity, the error of a frequent-items sketch is at most 0.043% of the total row count.
_SKETCH_CAPACITY = 6000


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first `n` rows of each group sorted by `order_by`, with their 1-based rank in `place`.

    Spark applies the limit in every task before the shuffle, so even a very large group shuffles only a few rows.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= n)


def compute_count_quantiles(
    df: DataFrame, keys: Sequence[str], column: str, permilles: Mapping[str, int]
) -> DataFrame:
    """Compute exact per-group quantiles of a `column` of counts, with the group's row count as `total`.

    Each name in `permilles` gets the value at position total * permille / 1000, rounded up. Only the
    histogram is sorted: counts that sum to N have at most sqrt(2N) distinct values.
    """
    group_window = Window.partitionBy(*keys)
    histogram_df = df.groupBy(*keys, column).agg(count("*").alias("times"))
    cumulative_df = histogram_df.withColumns(
        {
            "reached": F.sum("times").over(group_window.orderBy(column)),
            "total": F.sum("times").over(group_window),
        }
    )
    quantiles = (
        F.min(
            when(col("reached") * 1000 >= col("total") * permille, col(column))
        ).alias(name)
        for name, permille in permilles.items()
    )
    return cumulative_df.groupBy(*keys).agg(F.max("total").alias("total"), *quantiles)


def heavy_hitters(df: DataFrame, value: Column, min_share: float) -> DataFrame:
    """Return each `value` whose estimated `count` is at least `min_share` of the exact `total`, in batch or streaming.

    Each task builds one fixed-size sketch, and only the sketches are merged.
    """
    if not 0.001 <= min_share <= 1:
        raise ValueError(
            "the share must be between 0.001 and 1, well above the error of the sketch"
        )
    top_k = call_function(
        "approx_top_k", value, lit(int(1 / min_share) + 1), lit(_SKETCH_CAPACITY)
    )
    return (
        df.agg(top_k.alias("top"), count("*").alias("total"))
        .select(inline("top").alias("value", "count"), "total")
        .filter(col("count") >= col("total") * min_share)
    )
