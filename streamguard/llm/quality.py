"""Select documents that resemble a high-quality target set, using importance resampling (Xie et al., 2023).

The target and raw corpora each get a generative model: a distribution over hashed unigrams and bigrams of words and
punctuation runs. A document's importance weight is its likelihood ratio under the two models. Taking the top k
documents by log weight plus Gumbel noise gives a weighted sample without replacement.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    lit,
    log,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from streamguard.llm.arrays import lengths_to_run_ids
from streamguard.llm.corpus import select_texts
from streamguard.llm.words import tokenize_alphanumeric, hash_ngrams, split_text_batches
from streamguard.operators.joins import materialize

NUM_BUCKETS = 10_000

# Interpolation weight of the raw model in the target model. Bounds the penalty for n-grams unseen in the target.
_BACKOFF = 0.01
_QUANTILE_ERROR = 1e-3


def importance_resample(
    docs: DataFrame,
    target: DataFrame,
    share: float,
    buckets: int = NUM_BUCKETS,
    seed: int = 0,
) -> DataFrame:
    """Return `doc_id`, `n_grams`, `log_weight`, the Gumbel-perturbed `key` and a `selected` flag for each document.

    Selects exactly the fraction `share` of the documents, rounded. Both models count all n-grams in their corpora.
    The noise is derived from `seed` and the id, so results are deterministic. Ties go to the smaller id.

    A text without words has a log weight of 0. If the target has no words, all log weights are 0 and the sample is
    uniform. Rows are deduplicated by id.
    """
    if not 0 <= share <= 1:
        raise ValueError("the share must lie between 0 and 1")
    texts = select_texts(docs)
    ratios = compute_log_ratios(
        count_ngrams(select_texts(target), buckets), count_ngrams(texts, buckets)
    )
    weighted_df = texts.mapInArrow(
        partial(_compute_log_weights, ratios),
        "doc_id bigint, n_grams bigint, log_weight double",
    )
    keyed = materialize(
        weighted_df.withColumn("key", col("log_weight") + _gumbel_noise(seed))
    )
    return keyed.rows.withColumn(
        "selected", is_in_top_k(keyed.rows, round(share * keyed.count))
    )


def count_ngrams(texts: DataFrame, buckets: int) -> np.ndarray:
    """Count the n-grams of `texts` per hash bucket. Each task pre-aggregates to one count per bucket."""
    counts_df = texts.select("text").mapInArrow(
        partial(_count_partition_ngrams, buckets), "bucket bigint, grams bigint"
    )
    totals = counts_df.groupBy("bucket").agg(F.sum("grams").alias("grams")).toArrow()
    counts = np.zeros(buckets)
    counts[totals["bucket"].to_numpy()] = totals["grams"].to_numpy()
    return counts


def compute_log_ratios(target_counts: np.ndarray, raw_counts: np.ndarray) -> np.ndarray:
    """Compute the log ratio of target to raw model probability for each bucket."""
    raw_probs = (raw_counts + 1) / (raw_counts + 1).sum()
    target_probs = (
        target_counts / target_counts.sum() if target_counts.any() else raw_probs
    )
    return np.log((1 - _BACKOFF) * (target_probs / raw_probs) + _BACKOFF)


def is_in_top_k(df: DataFrame, k: int, collect_limit: int = 10_000) -> Column:
    """Return whether a row is in the top `k` by `key`, breaking ties by the smaller `doc_id`.

    Avoids a global sort. Each pass uses approximate quantiles to narrow the range containing the k-th key roughly
    a hundredfold, until that key is within the top `collect_limit` rows of the range.
    """
    if k < 1:
        return lit(False)
    key, count = col("key"), df.count()
    while k > collect_limit:
        quantile = 1 - k / count
        probs = [
            max(quantile - 3 * _QUANTILE_ERROR, 0.0),
            min(quantile + 1 / count + 3 * _QUANTILE_ERROR, 1.0),
        ]
        low, high = df.approxQuantile("key", probs, _QUANTILE_ERROR)
        num_above, num_in_range = df.agg(
            count_if(key > high), count_if(key.between(low, high))
        ).first()
        if num_in_range == count:
            break
        df = df.filter(key.between(low, high))
        k = k - num_above
        count = num_in_range
    top_k_df = df.orderBy(key.desc(), "doc_id").limit(k)
    cutoff = top_k_df.agg(F.max(struct((-key).alias("negated"), "doc_id"))).first()[0]
    return (key > -cutoff.negated) | (
        (key == -cutoff.negated) & (col("doc_id") <= cutoff.doc_id)
    )


def _gumbel_noise(seed: int) -> Column:
    uniform = (shiftrightunsigned(xxhash64(lit(seed), "doc_id"), 12) + 0.5) / float(
        1 << 52
    )
    return -log(-log(uniform))


def _hash_ngrams(texts: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash bucket of every unigram and bigram."""
    tokens = tokenize_alphanumeric(texts, punctuation=True)
    hashes = tokens.hashes()
    row_ids = lengths_to_run_ids(np.diff(tokens.bounds))
    same_row = row_ids[1:] == row_ids[:-1]
    ngrams = np.concatenate([hashes, hash_ngrams(hashes, 2)[same_row]])
    return np.concatenate([row_ids, row_ids[1:][same_row]]), (
        ((ngrams >> 32) * np.uint64(buckets)) >> 32
    ).view(np.int64)


def _count_partition_ngrams(
    buckets: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(buckets, np.int64)
    for chunk in split_text_batches(batches):
        counts += np.bincount(
            _hash_ngrams(chunk["text"], buckets)[1], minlength=buckets
        )
    yield pa.record_batch(
        {"bucket": np.flatnonzero(counts), "grams": counts[counts > 0]}
    )


def _compute_log_weights(
    ratios: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in split_text_batches(batches):
        row_ids, bucket_ids = _hash_ngrams(chunk["text"], len(ratios))
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_grams": np.bincount(row_ids, minlength=len(chunk)),
                "log_weight": np.bincount(
                    row_ids, ratios[bucket_ids], len(chunk)
                ).astype(float),
            }
        )
