"""Toxicity classifier training, corpus scoring and per-language threshold calibration."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    floor,
    least,
    lit,
    octet_length,
    sequence,
    struct,
    when,
    xxhash64,
)

from streamguard.cluster import checkpoint
from streamguard.llm.corpus import (
    resolve_binary_labels,
    select_texts,
    exclude_documents,
)
from streamguard.llm.toxicity.network import (
    CHUNK_BYTES,
    NetworkConfig,
    ToxicityClassifier,
)
from streamguard.llm.words import split_text_batches
from streamguard.operators.joins import lookup_join, materialize

_DEFAULT_THRESHOLD = 0.5
_THRESHOLD_STEPS = 100


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. The sample is capped at `max_per_label` documents per class and `max_bytes` of text.

    A language gets its own threshold if it has at least `min_per_language` labelled documents in each class.
    """

    max_per_label: int = 4000
    max_bytes: int = 32 << 20
    min_per_language: int = 20
    design: NetworkConfig = NetworkConfig()


def score_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> DataFrame:
    """Return each document's `doc_id`, `score` from 0 to 1, `threshold` for its `lang`, and `rejected` flag.

    `labels` has `doc_id` and a 0/1 `toxic` column; invalid rows are ignored and conflicts resolve to 1. A document is
    scored on its full text only. Each language's threshold minimizes misclassifications across all of its labelled
    documents; a null language is treated as its own group.

    Null and empty texts score the same as fully out-of-vocabulary texts. If either class is missing, all scores are 0
    and nothing is rejected. Rows are deduplicated by id.
    """
    texts_df = select_texts(docs, "lang")
    valid_labels_df = checkpoint(
        resolve_binary_labels(labels, "toxic").join(
            texts_df.select("doc_id"), "doc_id", "semi"
        )
    )
    network = train_classifier(
        texts_df.select("doc_id", "text"), valid_labels_df, config
    )
    # Wrap the join key in a struct to make the join null-safe: structs with null fields compare equal.
    keyed_df = texts_df.select(
        "doc_id",
        "text",
        struct(col("lang").cast("string").alias("lang")).alias("language"),
    )
    schema = "doc_id bigint, language struct<lang: string>, score double"
    scored_df = checkpoint(
        keyed_df.mapInArrow(partial(_score_batches, network), schema)
    )
    thresholds_df = materialize(
        calibrate_thresholds(
            scored_df.join(valid_labels_df, "doc_id"), config.min_per_language
        )
    )
    threshold = coalesce("threshold", lit(_DEFAULT_THRESHOLD))
    return lookup_join(scored_df, thresholds_df, "language", "left").select(
        "doc_id",
        "score",
        threshold.alias("threshold"),
        (col("score") >= threshold).alias("rejected"),
    )


def drop_toxic(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> DataFrame:
    """Filter out documents classified as toxic, preserving all columns."""
    return exclude_documents(
        docs, score_toxicity(docs, labels, config).filter("rejected")
    )


def train_classifier(
    texts_df: DataFrame, labels_df: DataFrame, config: TrainingConfig
) -> ToxicityClassifier:
    """Fit the classifier on a size-limited sample of the labelled texts, selected by hash of `doc_id`.

    If the sample exceeds the byte limit, the longest texts are dropped. Sample weights restore the class distribution.
    """
    class_counts = labels_df.agg(
        *(count_if(col("label") == label) for label in (0, 1))
    ).first()
    class_dfs = (
        labels_df.filter(col("label") == label).orderBy(xxhash64("doc_id"))
        for label in (0, 1)
    )
    sampled_labels_df = materialize(
        DataFrame.union(*(df.limit(config.max_per_label) for df in class_dfs))
    )
    sample_df = checkpoint(
        lookup_join(texts_df, sampled_labels_df, "doc_id").withColumn(
            "bytes", octet_length("text")
        )
    )
    sorted_sizes = (
        sample_df.select("bytes", "doc_id")
        .toArrow()
        .sort_by([("bytes", "ascending"), ("doc_id", "ascending")])
    )
    cutoff_index = np.searchsorted(
        np.cumsum(sorted_sizes["bytes"].to_numpy()), config.max_bytes, "right"
    )
    for first_excluded in sorted_sizes.slice(cutoff_index, 1).to_pylist():
        tiebreaker = (col("bytes") == first_excluded["bytes"]) & (
            col("doc_id") < first_excluded["doc_id"]
        )
        sample_df = sample_df.filter(
            (col("bytes") < first_excluded["bytes"]) | tiebreaker
        )

    examples = sample_df.orderBy("doc_id").toArrow()
    labels = examples["label"].to_numpy()
    weights = np.array(class_counts)[labels] / np.bincount(labels, minlength=2)[labels]
    return ToxicityClassifier(examples["text"], labels, weights, config.design)


def calibrate_thresholds(labelled_df: DataFrame, min_per_language: int) -> DataFrame:
    """Find the `threshold` on `score` that minimizes errors for each `language` with enough rows per `label`.

    Candidates are multiples of 0.01, and ties go to the one closest to 0.5. Only the score histogram is sorted.
    """
    score_bin = least(
        floor(col("score") * _THRESHOLD_STEPS), lit(_THRESHOLD_STEPS - 1)
    ).alias("step")
    class_counts = F.sum("label").alias("toxic"), F.sum(1 - col("label")).alias("clean")
    language_window = Window.partitionBy("language")
    error_count = when(col("step") >= col("cut"), col("clean")).otherwise(col("toxic"))
    best_candidate = F.min(
        struct(
            "errors", F.abs(col("cut") - _THRESHOLD_STEPS * _DEFAULT_THRESHOLD), "cut"
        )
    )
    return (
        labelled_df.groupBy("language", score_bin)
        .agg(*class_counts)
        .withColumn(
            "rarer",
            least(
                F.sum("toxic").over(language_window),
                F.sum("clean").over(language_window),
            ),
        )
        .filter(col("rarer") >= min_per_language)
        .withColumn("cut", explode(sequence(lit(1), lit(_THRESHOLD_STEPS - 1))))
        .groupBy("language", "cut")
        .agg(F.sum(error_count).alias("errors"))
        .groupBy("language")
        .agg((best_candidate["cut"] / _THRESHOLD_STEPS).alias("threshold"))
    )


def _score_batches(
    network: ToxicityClassifier, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in split_text_batches(batches, CHUNK_BYTES):
        yield chunk.drop_columns("text").append_column(
            "score", pa.array(network.chances(chunk["text"]))
        )
