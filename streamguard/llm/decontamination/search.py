"""Find benchmark items in documents: look up candidates by rare shingles, then verify by weighted shingle overlap.

A window is a span of a document with as many words as an item, or the whole document if that is shorter. Their
similarity is the fraction of the item's shingle weight contained in the window. Shingles are weighted by inverse
frequency across the benchmark, so boilerplate such as a shared instruction contributes little.

An item's anchors are its highest-weight shingles, chosen so that the remaining weight is below the threshold. Any
window that reaches the threshold must contain an anchor, so verifying only those windows gives no false negatives.

Items longer than 63 words are split into overlapping passages of that size. An item matches if any passage does.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    lit,
    log1p,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from streamguard.cluster import checkpoint
from streamguard.llm.arrays import (
    lengths_to_offsets,
    lengths_to_run_ids,
    concat_ranges,
    slice_by_weight,
)
from streamguard.llm.corpus import select_texts, exclude_documents
from streamguard.llm.words import tokenize_alphanumeric, hash_ngrams, split_text_batches

_PASSAGE_WORDS = 63
# A lookup table on this many leading hash bits rejects most shingles without a binary search.
_PREFILTER_BITS = 22
# Prefix sums use weights rounded up to whole units, so they never underestimate a window however long the text is.
_WEIGHT_UNIT = 2.0**-10
# The filters lower the threshold by this tolerance, since a similarity may be rounded up to it.
_EPSILON = 1e-9
_ANCHOR_BATCH_SIZE = 4096
_VERIFY_BATCH_SIZE = 512

_MATCH_SCHEMA = "doc_id bigint, item_id bigint, similarity double, first_word bigint"


@dataclass(frozen=True)
class SearchConfig:
    """Match criteria. `shard_passages` is the approximate limit on passages sent to the tasks at a time."""

    shingle_words: int = 5
    threshold: float = 0.8
    shard_passages: int = 8192

    def __post_init__(self) -> None:
        if self.threshold <= 0:
            raise ValueError(
                "the threshold must be positive, or every document would match every item"
            )


def find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, search: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return each matching (`doc_id`, `item_id`) pair with the `similarity` and `first_word` of its best window.

    Case and punctuation are ignored. Every window that reaches the threshold is found, whether it is verbatim,
    shortened or edited. The documents are never shuffled: they are scanned once per benchmark shard.

    Texts without words never match, and an item shorter than a shingle must occur in full. `docs` is deduplicated
    by id. Every distinct row of `benchmark` is searched for, even if its id is null or duplicated.
    """
    texts = select_texts(docs)
    passages = checkpoint(_build_weighted_passages(benchmark, search.shingle_words))
    num_shards = passages.count() // search.shard_passages + 1

    def find_shard_matches(shard: int) -> DataFrame:
        shard_table = passages.filter(
            pmod(xxhash64("item_id", "words"), lit(num_shards)) == shard
        ).toArrow()
        return checkpoint(
            texts.mapInArrow(
                partial(_scan_for_matches, shard_table, search), _MATCH_SCHEMA
            )
        )

    best_start = F.min(struct(-col("similarity"), "first_word"))["first_word"]
    matches = reduce(DataFrame.union, map(find_shard_matches, range(num_shards)))
    return matches.groupBy("doc_id", "item_id").agg(
        F.max("similarity").alias("similarity"), best_start.alias("first_word")
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, search: SearchConfig = SearchConfig()
) -> DataFrame:
    """Drop the documents that match any benchmark item, preserving all columns."""
    return exclude_documents(docs, find_benchmark_matches(docs, benchmark, search))


def _build_weighted_passages(benchmark: DataFrame, shingle_words: int) -> DataFrame:
    """Return each passage's `item_id`, hashed `words`, and distinct `shingles` sorted by ascending `weights`."""
    items = benchmark.select(
        col("item_id").cast("bigint"), col("text").cast("string")
    ).dropna(subset="text")
    schema = "item_id bigint, words binary, shingles array<bigint>"
    passages = checkpoint(
        items.mapInArrow(
            partial(_split_into_passages, shingle_words), schema
        ).distinct()
    )
    shingles = passages.select("item_id", "words", explode("shingles").alias("shingle"))
    weights = shingles.groupBy("shingle").agg(
        log1p(passages.count() / count("*")).alias("weight")
    )
    sorted_shingles = sort_array(collect_list(struct("weight", "shingle")))
    return (
        shingles.join(weights, "shingle")
        .groupBy("item_id", "words")
        .agg(
            sorted_shingles["shingle"].alias("shingles"),
            sorted_shingles["weight"].alias("weights"),
        )
    )


def _split_into_passages(
    shingle_words: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        {"item_id": pa.int64(), "words": pa.binary(), "shingles": pa.list_(pa.int64())}
    )
    for chunk in split_text_batches(batches):
        words = tokenize_alphanumeric(chunk["text"])
        rows = []
        for item_id, hashes in zip(
            chunk["item_id"].to_pylist(), np.split(words.hashes(), words.bounds[1:-1])
        ):
            last_start = max(len(hashes) - _PASSAGE_WORDS, 0)
            for start in (
                [*range(0, last_start, _PASSAGE_WORDS // 2), last_start]
                if len(hashes)
                else []
            ):
                passage = hashes[start : start + _PASSAGE_WORDS]
                shingles = np.unique(
                    hash_ngrams(passage, min(shingle_words, len(passage)))
                ).view(np.int64)
                rows.append(
                    {
                        "item_id": item_id,
                        "words": passage.tobytes(),
                        "shingles": shingles,
                    }
                )
        yield pa.RecordBatch.from_pylist(rows, schema)


class _ShingleIndex:
    """Inverted index over the passages whose shingles are `width` words long."""

    def __init__(self, passages: pa.Table, width: int, threshold: float) -> None:
        self._item_ids = passages["item_id"].combine_chunks()
        self._width, self._threshold = width, threshold
        self._spans = _sizes(passages) - width + 1
        counts = pc.list_value_length(passages["shingles"]).to_numpy()
        shingles = pc.list_flatten(passages["shingles"]).to_numpy().view(np.uint64)
        weights = pc.list_flatten(passages["weights"]).to_numpy()
        valid_mask = np.arange(counts.max()) < counts[:, None]
        self._shingles = np.zeros(valid_mask.shape, np.uint64)
        self._weights = np.zeros(valid_mask.shape)
        self._shingles[valid_mask], self._weights[valid_mask] = shingles, weights
        self._needed = (threshold - _EPSILON) * self._weights.sum(axis=1)

        self._known, first_indices, shingle_ids = np.unique(
            shingles, return_index=True, return_inverse=True
        )
        self._units = np.ceil(weights[first_indices] / _WEIGHT_UNIT).astype(np.int64)
        self._sieve = np.zeros(1 << _PREFILTER_BITS, bool)
        self._sieve[self._known >> (64 - _PREFILTER_BITS)] = True
        is_anchor = (self._weights.cumsum(axis=1) >= self._needed[:, None])[valid_mask]
        self._anchored = lengths_to_run_ids(counts)[is_anchor][
            np.argsort(shingle_ids[is_anchor])
        ]
        self._bounds = lengths_to_offsets(
            np.bincount(shingle_ids[is_anchor], minlength=len(self._known))
        )

    def matches(
        self, doc_ids: pa.Array, hashes: np.ndarray, offsets: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        """Yield the windows that reach the threshold. `offsets` delimits each document's word `hashes`."""
        ngrams = hash_ngrams(hashes, self._width)
        positions, shingle_ids = self._occurrences(ngrams, offsets)
        prefix_sums = lengths_to_offsets(self._units[shingle_ids])
        counts = self._bounds[shingle_ids + 1] - self._bounds[shingle_ids]
        for batch in slice_by_weight(counts, _ANCHOR_BATCH_SIZE):
            postings = self._anchored[
                concat_ranges(self._bounds[shingle_ids[batch]], counts[batch])
            ]
            rows, starts, stops, passages = self._windows(
                np.repeat(positions[batch], counts[batch]), postings, offsets
            )
            # The weight of all indexed shingles in a window is an upper bound on its overlap with any one passage.
            upper_bounds = (
                prefix_sums[np.searchsorted(positions, stops)]
                - prefix_sums[np.searchsorted(positions, starts)]
            ) * _WEIGHT_UNIT
            mask = upper_bounds >= self._needed[passages]
            rows = rows[mask]
            starts = starts[mask]
            stops = stops[mask]
            passages = passages[mask]
            similarities = self._similarities(ngrams, starts, stops, passages)
            candidates = {
                "doc_id": doc_ids.take(rows),
                "item_id": self._item_ids.take(passages),
                "similarity": similarities,
                "first_word": starts - offsets[rows],
            }
            if (is_match := similarities >= self._threshold).any():
                yield pa.record_batch(candidates).filter(is_match)

    def _occurrences(
        self, ngrams: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions and ids of indexed shingles in `ngrams` that do not cross a document boundary."""
        positions = np.flatnonzero(self._sieve[ngrams >> (64 - _PREFILTER_BITS)])
        shingle_ids = np.minimum(
            np.searchsorted(self._known, ngrams[positions]), len(self._known) - 1
        )
        within_doc = (
            positions + self._width
            <= offsets[np.searchsorted(offsets, positions, "right")]
        )
        is_hit = within_doc & (self._known[shingle_ids] == ngrams[positions])
        return positions[is_hit], shingle_ids[is_hit]

    def _windows(
        self, positions: np.ndarray, passages: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the row, start and stop shingle positions, and passage of each window containing an anchor."""
        order = np.lexsort((positions, passages))
        positions = positions[order]
        passages = passages[order]
        rows = np.searchsorted(offsets, positions, "right") - 1
        spans = self._spans[passages]
        doc_ends = offsets[rows + 1] - self._width + 1
        first_starts = np.maximum(positions - spans + 1, offsets[rows])
        last_starts = np.clip(doc_ends - spans, offsets[rows], positions)
        # Avoid duplicates: emit a window containing several anchors of its passage only for the first one.
        repeat_idx = np.flatnonzero(passages[1:] == passages[:-1]) + 1
        first_starts[repeat_idx] = np.maximum(
            first_starts[repeat_idx], last_starts[repeat_idx - 1] + 1
        )
        counts = last_starts - first_starts + 1
        starts = concat_ranges(first_starts, counts)
        anchors = lengths_to_run_ids(counts)
        return (
            rows[anchors],
            starts,
            np.minimum(starts + spans[anchors], doc_ends[anchors]),
            passages[anchors],
        )

    def _similarities(
        self,
        ngrams: np.ndarray,
        starts: np.ndarray,
        stops: np.ndarray,
        passages: np.ndarray,
    ) -> np.ndarray:
        """Compute the fraction of each passage's weight that is contained in its window."""
        scores = np.empty(len(starts))
        steps = np.arange(self._spans.max())
        for batch_start in range(0, len(starts), _VERIFY_BATCH_SIZE):
            batch = slice(batch_start, batch_start + _VERIFY_BATCH_SIZE)
            window_ngrams = ngrams[
                np.minimum(starts[batch, None] + steps, stops[batch, None] - 1)
            ]
            in_window = (
                self._shingles[passages[batch], :, None] == window_ngrams[:, None, :]
            ).any(axis=2)
            weights = self._weights[passages[batch]]
            scores[batch] = (weights * in_window).sum(axis=1) / weights.sum(axis=1)
        return scores.round(12)


def _sizes(passages: pa.Table) -> np.ndarray:
    return pc.binary_length(passages["words"]).to_numpy() // 8


def _scan_for_matches(
    passages: pa.Table, search: SearchConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    widths = np.minimum(_sizes(passages), search.shingle_words)
    indexes = [
        _ShingleIndex(passages.filter(widths == width), width, search.threshold)
        for width in np.unique(widths).tolist()
    ]
    for chunk in split_text_batches(batches):
        words = tokenize_alphanumeric(chunk["text"])
        hashes = words.hashes()
        for index in indexes:
            yield from index.matches(chunk["doc_id"], hashes, words.bounds)
