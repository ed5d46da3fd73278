"""Queries that run each corpus operator with production settings on the full tables in a directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    avg,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    crc32,
    isnotnull,
    length,
    lit,
    sha2,
    sort_array,
    struct,
    when,
)

from streamguard.cluster import checkpoint, new_work_dir
from streamguard.llm.corpus import resolve_binary_labels, read_table
from streamguard.llm.decontamination.search import find_benchmark_matches
from streamguard.llm.exact_dedup import find_exact_duplicates
from streamguard.llm.jaccard.join import cluster_near_duplicates
from streamguard.llm.lines.dedup import dedup_lines
from streamguard.llm.mixing import CorpusMix, MixConfig, cyclic_weights
from streamguard.llm.pii.kinds import KINDS
from streamguard.llm.pii.spans import find_pii_spans
from streamguard.llm.quality import importance_resample
from streamguard.llm.tokens.store import TokenStore
from streamguard.llm.toxicity.scoring import score_toxicity
from streamguard.llm.warc.reader import read_records, resolve_revisits
from streamguard.llm.warc.writer import write_pages
from streamguard.operators.joins import lookup_join, materialize

MIX_CONFIG = MixConfig(cyclic_weights([5, 2, 1]), total_share=1.5, max_epochs=2)
TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 1


def decontamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's contamination flag, number of matched benchmark items and maximum similarity."""
    docs = read_table(spark, sf_dir, "documents")
    matches_df = find_benchmark_matches(docs, read_table(spark, sf_dir, "benchmark"))
    num_items = count("similarity")
    max_score = coalesce(F.max("similarity"), lit(0.0))
    by_doc = _ids(docs).join(matches_df, "doc_id", "left").groupBy("doc_id")
    return by_doc.agg(
        (num_items > 0).alias("contaminated"),
        num_items.alias("n_items"),
        max_score.alias("similarity"),
    )


def exact_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, keeping the document with the largest id in each group."""
    return find_exact_duplicates(read_table(spark, sf_dir, "documents"), keep="largest")


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mix the sources to 150% of the corpus size with weights 5, 2 and 1, and report the words sampled per document."""
    return CorpusMix(read_table(spark, sf_dir, "documents"), MIX_CONFIG).report()


def token_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store the token ids of all documents, and read back each document's offset, length and checksum."""
    return compute_token_digests(read_table(spark, sf_dir, "documents"))


def compute_token_digests(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write a token store to the shared directory and summarise it. `tokenizer_dir` defaults to `$TOKENIZER_DIR`."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    store = TokenStore.write(
        docs, new_work_dir(docs.sparkSession, "tokens"), tokenizer_path, EOS_TOKEN_ID
    )
    return store.documents().select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and links, at a Jaccard threshold of 0.8 on 5-word shingles."""
    return cluster_near_duplicates(read_table(spark, sf_dir, "documents"))


def quality_selection(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Resample towards documents labelled high quality, using the positive label rate as the sampling fraction."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    labels = materialize(
        resolve_binary_labels(read_table(spark, sf_dir, "labels"), "quality")
    )
    target_df = lookup_join(
        docs, labels.reshaped(labels.rows.filter(col("label") == 1)), "doc_id", "semi"
    )
    return importance_resample(
        docs,
        target_df,
        share=labels.rows.agg(coalesce(avg("label"), lit(1.0))).first()[0],
    )


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List each document's PII spans, with counts and a digest for the base kinds."""
    docs = read_table(spark, sf_dir, "documents")
    kind_order = array_position(lit([kind.name for kind in KINDS]), col("kind"))
    span = struct(
        kind_order, "start", concat_ws(":", "kind", "start", "end").alias("text")
    )

    def format_spans(condition: Column) -> Column:
        return array_join(sort_array(collect_list(when(condition, span)))["text"], ",")

    return (
        _ids(docs)
        .join(find_pii_spans(docs), "doc_id", "left")
        .groupBy("doc_id")
        .agg(
            *(
                count_if(col("kind") == kind.name).alias(f"n_{kind.name}")
                for kind in KINDS
                if kind.base
            ),
            sha2(format_spans(col("base")), 256).alias("base_sha256"),
            format_spans(isnotnull("kind")).alias("spans"),
        )
    )


def warc_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to WARC files, read them back, and return each page's payload size, digest and record type."""
    warc_dir = new_work_dir(spark, "warc")
    write_pages(read_table(spark, sf_dir, "pages"), warc_dir)
    sized_df = read_records(spark, warc_dir).withColumn(
        "payload_bytes", length("payload").cast("bigint")
    )
    payload_cols = ["payload_bytes", "payload_digest"]
    records_df = checkpoint(
        sized_df.select(
            "record_id", "record_type", "refers_to", "page_id", *payload_cols, "fault"
        )
    )
    return resolve_revisits(records_df, ["page_id", *payload_cols]).select(
        "page_id",
        *(coalesce(name, f"original.{name}").alias(name) for name in payload_cols),
        "record_type",
        col("original.page_id").alias("refers_to"),
        "fault",
    )


def line_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all documents, removing lines within an edit distance of 3 of an earlier line."""
    return dedup_lines(read_table(spark, sf_dir, "documents"))


def toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score all documents for toxicity, holding out the labels of 20% of them from training."""
    is_held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    train_labels = read_table(spark, sf_dir, "labels").filter(~is_held_out)
    predicted = (col("score") >= 0.5).cast("int")
    return score_toxicity(read_table(spark, sf_dir, "documents"), train_labels).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "threshold",
        "rejected",
    )


def _ids(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id").dropna().distinct()
