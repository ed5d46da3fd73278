"""Exact deduplication by a 128-bit content hash, verified by byte comparison."""

from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, sha2, substring, unhex

from streamguard.cluster import checkpoint
from streamguard.llm.corpus import select_texts, exclude_documents
from streamguard.operators.joins import lookup_join, materialize

KeepPolicy = Literal["smallest", "largest"]

_KEEP_AGGREGATES = {"smallest": F.min, "largest": F.max}


def find_exact_duplicates(
    docs: DataFrame, keep: KeepPolicy = "smallest", hash_bits: int = 128
) -> DataFrame:
    """Return `doc_id`, `keep_id` (the retained copy), `group_size`, `kept` and `text_sha256` for each document.

    Documents are grouped by the first `hash_bits` of their SHA-256. Bytes are compared only in groups with multiple
    documents, and groups with a hash collision are split by text. Every step aggregates before it shuffles, so a
    text may have any number of duplicates.

    Texts are not normalised, except that null is treated as empty. The input is first deduplicated by id.
    """
    if keep not in _KEEP_AGGREGATES or hash_bits % 4 or not 0 <= hash_bits <= 256:
        raise ValueError(
            "keep the smallest or the largest id, and take up to 256 bits in steps of 4"
        )
    agg_exprs = [
        _KEEP_AGGREGATES[keep]("doc_id").alias("keep_id"),
        count("*").alias("group_size"),
    ]
    texts = select_texts(docs)
    hashes = checkpoint(texts.select("doc_id", sha2("text", 256).alias("text_sha256")))
    hashes = hashes.withColumn(
        "hash", unhex(substring("text_sha256", 1, hash_bits // 4))
    )

    groups = materialize(
        hashes.groupBy("hash").agg(*agg_exprs).filter(col("group_size") > 1)
    )
    members = materialize(
        lookup_join(hashes.select("doc_id", "hash"), groups, "hash", "semi")
    )
    candidates = lookup_join(texts, members, "doc_id").select(
        "doc_id", "hash", col("text").cast("binary").alias("bytes")
    )
    distinct_text_counts = (
        candidates.select("hash", "bytes").distinct().groupBy("hash").count()
    )
    collisions = materialize(
        distinct_text_counts.filter(col("count") > 1).select("hash")
    )

    assignments = lookup_join(hashes, groups, "hash", "left")
    if collisions.count:
        resolved = _resolve_hash_collisions(
            lookup_join(candidates, collisions, "hash", "semi"), agg_exprs
        )
        assignments = lookup_join(assignments, collisions, "hash", "anti").unionByName(
            resolved
        )
    keep_id = coalesce("keep_id", "doc_id")
    return assignments.select(
        "doc_id",
        keep_id.alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        (keep_id == col("doc_id")).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame, keep: KeepPolicy = "smallest") -> DataFrame:
    """Keep one document per distinct text, preserving all columns."""
    return exclude_documents(
        docs, find_exact_duplicates(docs, keep).filter(~col("kept"))
    )


def _resolve_hash_collisions(
    colliding_docs: DataFrame, agg_exprs: list[Column]
) -> DataFrame:
    colliding_docs = checkpoint(colliding_docs)
    groups = materialize(colliding_docs.groupBy("bytes").agg(*agg_exprs))
    return (
        lookup_join(colliding_docs, groups, "bytes")
        .withColumn("text_sha256", sha2("bytes", 256))
        .drop("bytes")
    )
