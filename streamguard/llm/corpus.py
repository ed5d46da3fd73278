"""Helpers for corpus tables, and the input contract shared by the operators.

A document consists of a `doc_id` and a `text`. Unless an operator states otherwise:

- rows with a null id are dropped;
- rows with the same id are deduplicated, keeping the row with the greatest text;
- a null text is treated as empty, and texts are never truncated;
- other columns are ignored regardless of their names, and filters pass them through unchanged;
- empty input produces empty output.

The operators scan their input several times, and a retried task must see the same rows in the same order. A stored
table guarantees this; write out or checkpoint any DataFrame that is the result of a shuffle.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit, max_by, struct

from streamguard.cluster import checkpoint
from streamguard.operators.joins import lookup_join, materialize


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory `<name>.parquet` in `data_dir`."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def deduplicate_by_key(
    df: DataFrame, key: str = "doc_id", order_col: str = "text"
) -> DataFrame:
    """Keep the row with the greatest `order_col` per non-null `key`. Without duplicates, only keys are shuffled."""
    non_null_df = df.filter(isnotnull(key))
    duplicate_keys = materialize(
        non_null_df.select(key)
        .groupBy(key)
        .count()
        .filter(col("count") > 1)
        .select(key)
    )
    if not duplicate_keys.count:
        return non_null_df
    wrapped = wrap_as_struct(non_null_df, key)
    max_row = max_by("row", struct(col("row")[order_col], col("row").cast("string")))
    deduplicated = checkpoint(
        lookup_join(wrapped, duplicate_keys, key, "semi")
        .groupBy(key)
        .agg(max_row.alias("row"))
    )
    return (
        lookup_join(wrapped, duplicate_keys, key, "anti")
        .unionByName(deduplicated)
        .select("row.*")
    )


def select_texts(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Deduplicate the documents and select `doc_id`, `text` (empty if null) and `extra_cols`."""
    doc_id = col("doc_id").cast("bigint")
    text = coalesce(col("text").cast("string"), lit(""))
    return deduplicate_by_key(docs).select(
        doc_id.alias("doc_id"), text.alias("text"), *extra_cols
    )


def exclude_documents(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    """Return the documents whose `doc_id` is not in `excluded_docs`, preserving all columns."""
    excluded_ids = materialize(excluded_docs.select("doc_id"))
    return lookup_join(
        wrap_as_struct(deduplicate_by_key(docs)), excluded_ids, "doc_id", "anti"
    ).select("row.*")


def wrap_as_struct(df: DataFrame, key: str = "doc_id") -> DataFrame:
    """Select `key` and nest all columns in a `row` struct to avoid name collisions with intermediate columns."""
    return df.select(key, struct("*").alias("row"))


def resolve_binary_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return one `label` per `doc_id` from the rows where `label_col` is 0 or 1. Conflicts resolve to 1."""
    label = col(label_col).cast("int")
    valid_df = labels.filter(isnotnull("doc_id") & label.isin(0, 1))
    return valid_df.groupBy(col("doc_id").cast("bigint").alias("doc_id")).agg(
        F.max(label).alias("label")
    )
