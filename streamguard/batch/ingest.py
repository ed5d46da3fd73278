"""Loads raw feeds into typed tables, either quarantining invalid rows or rejecting the load."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count, count_if, when

from streamguard.cluster import checkpoint
from streamguard.functions.time import floor_to_delivery
from streamguard.operators import parsing
from streamguard.operators.joins import lookup_join, measure_size
from streamguard.sinks.tables import SnapshotTable

Parser = Callable[[DataFrame], DataFrame]

PARSERS: dict[str, Parser] = {
    "access_lines": parsing.parse_accesses,
    "behavior_messages": parsing.parse_messages,
}


def load_with_quarantine(parsed: DataFrame, table: SnapshotTable) -> None:
    """Overwrite `table` with the parsed rows, partitioned into `outcome=accepted` and `outcome=quarantined`.

    Each partition can be read as a standalone table. The feed is parsed once, and both are committed atomically.
    """
    outcome = when(col("status") == parsing.STATUS_OK, "accepted").otherwise(
        "quarantined"
    )
    table.replace(parsed.withColumn("outcome", outcome), partition_by=["outcome"])


def get_valid_rows(table: SnapshotTable) -> DataFrame:
    """Return the accepted rows of a table written by `load_with_quarantine`."""
    return table.read().filter(col("outcome") == "accepted").drop("outcome", "status")


def get_quarantined_rows(table: SnapshotTable) -> DataFrame:
    """Return the rows quarantined by `load_with_quarantine` in their raw form, with their `status`."""
    return parsing.filter_invalid(
        table.read().filter(col("outcome") == "quarantined")
    ).drop("outcome")


def load_strictly(parsed: DataFrame, table: SnapshotTable) -> None:
    """Overwrite `table` with the parsed rows. Any invalid row fails the load and leaves the table unchanged."""
    table.replace(parsing.strict(parsed))


def summarize_delivery_validation(parsed: DataFrame) -> DataFrame:
    """Report each delivery's error counts by type, its first error time, and whether a strict load accepts it."""
    status = col("status")
    return parsed.groupBy(floor_to_delivery().alias("delivery")).agg(
        count("*").alias("total_rows"),
        count_if(status.isin(*parsing.STRUCTURE_ERRORS)).alias("shape_faults"),
        count_if(status.isin(*parsing.VALUE_ERRORS)).alias("value_faults"),
        F.min(when(status != parsing.STATUS_OK, col("arrived_at"))).alias(
            "first_fault_at"
        ),
        bool_and(status == parsing.STATUS_OK).alias("accepted"),
    )


def load_clean_deliveries(
    feed: DataFrame, parse: Parser, table: SnapshotTable
) -> DataFrame:
    """Load a raw feed's error-free deliveries in strict mode, and return the validation summary of all deliveries."""
    summary = checkpoint(summarize_delivery_validation(parse(feed)))
    valid_deliveries = measure_size(summary.filter("accepted").select("delivery"))
    load_strictly(
        parse(
            lookup_join(
                feed.withColumn("delivery", floor_to_delivery()),
                valid_deliveries,
                "delivery",
                "semi",
            )
        ),
        table,
    )
    return summary
