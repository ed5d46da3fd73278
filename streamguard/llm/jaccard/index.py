"""Distributed inverted index of segments and their one-deletion neighbourhoods, with cost-based probe selection.

The index is built in two passes, because neighbourhoods are large and most documents have no match. The first pass
indexes only segments. A set with enough unique segments has a zero-cost allocation, which proves it has no match, so
it is pruned. The second pass indexes both segments and neighbourhoods for the remaining sets.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, length

from streamguard.cluster import checkpoint
from streamguard.llm.arrays import (
    lengths_to_offsets,
    from_binary,
    lengths_to_run_ids,
    find_run_offsets,
    mix64,
    to_binary,
    to_lists,
)
from streamguard.llm.exchange import (
    compute_bucket_addresses,
    choose_bucket_count,
    gather,
    rank_and_count_occurrences,
    scatter,
)
from streamguard.llm.jaccard.pigeonhole import SimilarityConfig, allocate_segment_units
from streamguard.llm.jaccard.sets import (
    ShingleSets,
    compute_set_digests,
    build_shingle_sets,
)
from streamguard.llm.words import split_text_batches

_CHUNK_BYTES = 2 << 20
_PACKED_CHUNK_BYTES = 1 << 20
_NO_ID = np.iinfo(np.int64).max


def summarize_shingle_sets(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the `size`, `digest` and spare segment counts of the shingle set for each `doc_id`.

    `spare_at_home` and `spare_on_visit` are how many resident and non-resident segments the set can share with other
    sets without becoming a candidate.
    """
    schema = "doc_id bigint, size bigint, digest binary, spare_at_home bigint, spare_on_visit bigint"
    return texts.mapInArrow(partial(_summarize_batches, similarity), schema)


def find_candidate_documents(
    texts: DataFrame, summary: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the `doc_id` of every document whose shared segment count exceeds its spare segment count."""
    # There is roughly one segment per two shingles.
    buckets = choose_bucket_count(
        texts.sparkSession, (summary.agg(F.sum("size")).first()[0] or 0) // 2
    )
    segment_schema = "bucket bigint, doc_ids binary, resident binary"
    return (
        texts.mapInArrow(
            partial(_scatter_segments, similarity, buckets),
            f"{segment_schema}, tags binary",
        )
        .groupBy("bucket")
        .applyInArrow(
            lambda bucket: _scatter_shared_segments(buckets, bucket), segment_schema
        )
        .groupBy("bucket")
        .applyInArrow(
            _count_shared_segments, "doc_id bigint, at_home bigint, on_visit bigint"
        )
        .join(summary, "doc_id")
        .where(
            (col("at_home") > col("spare_at_home"))
            | (col("on_visit") > col("spare_on_visit"))
        )
        .select("doc_id")
        .union(
            summary.where(least("spare_at_home", "spare_on_visit") < 0).select("doc_id")
        )
    )


def build_probes_and_postings(
    texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return `copies`, `size`, `shingles`, `anchor`, lookup keys (`probes`) and index keys (`postings`) per `doc_id`.

    In a matching pair, the larger set probes a posting list that contains the other. Lists with no other set are
    omitted. The `anchor` is the minimum id in the lists that a set probes, which near-duplicates tend to share.
    """
    packed_schema = (
        "sheet bigint, doc_ids binary, copies binary, sizes binary, shingles binary"
    )
    packed_sets = checkpoint(
        texts.mapInArrow(partial(_pack_shingle_sets, similarity), packed_schema)
    )
    # Each 8-byte shingle produces roughly two keys.
    buckets = choose_bucket_count(
        texts.sparkSession,
        (packed_sets.agg(F.sum(length("shingles"))).first()[0] or 0) // 4,
    )
    count_fields = "segments binary, deletions binary, least binary"
    partial_counts = packed_sets.mapInArrow(
        partial(_scatter_key_counts, similarity, buckets),
        f"bucket bigint, tags binary, {count_fields}, sheet bigint",
    )
    total_counts = partial_counts.groupBy("bucket").applyInArrow(
        _aggregate_key_counts, f"sheet bigint, addresses binary, {count_fields}"
    )
    choose_probes = partial(_choose_probes, similarity, buckets)
    return (
        packed_sets.groupBy("sheet")
        .cogroup(total_counts.groupBy("sheet"))
        .applyInArrow(
            lambda sheet, lists: choose_probes(sheet, lists),
            "doc_id bigint, copies bigint, size bigint, shingles binary, anchor bigint,"
            " probes array<bigint>, postings array<bigint>",
        )
    )


def _summarize_batches(
    similarity: SimilarityConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in split_text_batches(batches):
        sets = build_shingle_sets(chunk["text"], similarity.shingle_words)
        segments = similarity.cut(sets)
        non_empty_counts = np.bincount(
            segments.stays[segments.lengths > 0], minlength=len(segments.sets)
        )
        spare_counts = np.zeros((2, len(chunk)), np.int64)
        spare_counts[segments.resident.astype(int), segments.sets] = (
            non_empty_counts - segments.all_units
        )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "size": sets.sizes,
                "digest": to_binary(
                    compute_set_digests(sets).ravel(), 2 * np.arange(len(chunk) + 1)
                ),
                "spare_at_home": spare_counts[1],
                "spare_on_visit": spare_counts[0],
            }
        )


def _scatter_segments(
    similarity: SimilarityConfig, buckets: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Partition the non-empty segments into buckets by key.

    Two occurrences per chunk are enough to show that a key is shared. Further occurrences are bucketed by document
    with tag 0, which prevents skew from hot keys.
    """
    for chunk in split_text_batches(batches, _CHUNK_BYTES):
        segments = similarity.cut(
            build_shingle_sets(chunk["text"], similarity.shingle_words)
        )
        owner_idx = segments.stays[segments.lengths > 0]
        keys = segments.keys[segments.lengths > 0]
        doc_ids = chunk["doc_id"].to_numpy()[segments.sets][owner_idx]
        is_overflow = rank_and_count_occurrences(keys)[0] >= 2
        keys[is_overflow] = mix64(doc_ids[is_overflow]) << 32
        addresses = compute_bucket_addresses(keys, buckets)
        yield scatter(
            addresses >> 32,
            doc_ids=doc_ids,
            resident=segments.resident[owner_idx],
            tags=addresses.astype(np.uint32),
        )


def _scatter_shared_segments(buckets: int, bucket: pa.Table) -> pa.Table:
    """Keep the shared segments and repartition them by document."""
    tags = gather(bucket, "tags", np.uint32)
    is_shared = (tags == 0) | pd.Series(tags).duplicated(keep=False).to_numpy()
    doc_ids = gather(bucket, "doc_ids", np.int64)[is_shared]
    is_resident = gather(bucket, "resident", bool)[is_shared]
    return pa.table(
        scatter(
            compute_bucket_addresses(mix64(doc_ids), buckets) >> 32,
            doc_ids=doc_ids,
            resident=is_resident,
        )
    )


def _count_shared_segments(bucket: pa.Table) -> pa.Table:
    doc_ids, rows = np.unique(gather(bucket, "doc_ids", np.int64), return_inverse=True)
    is_resident = gather(bucket, "resident", bool)
    resident_counts, non_resident_counts = (
        np.bincount(rows[mask], minlength=len(doc_ids))
        for mask in (is_resident, ~is_resident)
    )
    return pa.table(
        {"doc_id": doc_ids, "at_home": resident_counts, "on_visit": non_resident_counts}
    )


def _pack_shingle_sets(
    similarity: SimilarityConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pack the shingle sets of each chunk into one row, using its first document id as the chunk id (`sheet`)."""
    for chunk in split_text_batches(batches, _PACKED_CHUNK_BYTES):
        sets = build_shingle_sets(chunk["text"], similarity.shingle_words)
        doc_ids = chunk["doc_id"].to_numpy()
        copies = chunk["copies"].to_numpy()
        columns = {
            "doc_ids": doc_ids,
            "copies": copies,
            "sizes": sets.sizes,
            "shingles": sets.shingles,
        }
        yield pa.record_batch(
            {"sheet": doc_ids[:1]}
            | {name: [values.tobytes()] for name, values in columns.items()}
        )


def _unpack_shingle_sets(sheet: pa.Table | pa.RecordBatch) -> ShingleSets:
    return ShingleSets(
        gather(sheet, "shingles", np.uint64),
        lengths_to_offsets(gather(sheet, "sizes", np.int64)),
    )


def _scatter_key_counts(
    similarity: SimilarityConfig, buckets: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate each packed chunk by key: segment count, deletion count and minimum resident document id."""
    for sheet in (
        batch[row : row + 1] for batch in batches for row in range(len(batch))
    ):
        segments = similarity.cut(_unpack_shingle_sets(sheet))
        addresses = compute_bucket_addresses(
            np.concatenate([segments.keys, segments.deletion_keys()]), buckets
        )
        is_segment = (np.arange(len(addresses)) < len(segments.keys)).astype(np.uint32)
        resident_ids = np.where(
            segments.resident, gather(sheet, "doc_ids", np.int64)[segments.sets], _NO_ID
        )
        key_doc_ids = np.concatenate(
            [resident_ids[segments.stays], np.full(len(segments.shingles), _NO_ID)]
        )
        order = np.argsort(addresses)
        starts = find_run_offsets(addresses[order])[:-1]
        totals = {
            "tags": addresses[order[starts]].astype(np.uint32),
            "segments": np.add.reduceat(is_segment[order], starts, dtype=np.uint32),
            "deletions": np.add.reduceat(
                1 - is_segment[order], starts, dtype=np.uint32
            ),
            "least": np.minimum.reduceat(key_doc_ids[order], starts),
        }
        # Sorting by minimum id creates long runs in every column except the tags, which improves shuffle compression.
        id_order = np.argsort(totals["least"], kind="stable")
        rows = scatter(
            addresses[order[starts[id_order]]] >> 32,
            **{name: totals[name][id_order] for name in totals},
        )
        yield rows.append_column("sheet", pa.repeat(sheet["sheet"][0], len(rows)))


def _aggregate_key_counts(bucket: pa.Table) -> pa.Table:
    """Return each packed chunk's global totals for keys that occur more than once, at least once as a segment."""
    tags, offsets = from_binary(bucket["tags"], np.uint32)
    key_ids, unique_tags = pd.factorize(tags)
    segment_counts, deletion_counts = (
        np.bincount(key_ids, gather(bucket, name, np.uint32))
        for name in ("segments", "deletions")
    )
    shared_idx = np.flatnonzero(
        ((segment_counts > 0) & (segment_counts + deletion_counts > 1))[key_ids]
    )
    min_doc_ids = np.full(len(unique_tags), _NO_ID)
    np.minimum.at(
        min_doc_ids, key_ids[shared_idx], gather(bucket, "least", np.int64)[shared_idx]
    )
    totals = scatter(
        np.repeat(bucket["sheet"].to_numpy(), np.diff(offsets))[shared_idx],
        "sheet",
        addresses=tags[shared_idx] | np.uint64(bucket["bucket"][0].as_py() << 32),
        segments=segment_counts[key_ids[shared_idx]].astype(np.float32),
        deletions=deletion_counts[key_ids[shared_idx]].astype(np.float32),
        least=min_doc_ids[key_ids[shared_idx]],
    )
    return pa.table(totals)


def _choose_probes(
    similarity: SimilarityConfig, buckets: int, sheet: pa.Table, lists: pa.Table
) -> pa.Table:
    sets = _unpack_shingle_sets(sheet)
    doc_ids = gather(sheet, "doc_ids", np.int64)
    segments = similarity.cut(sets)
    deletion_keys = segments.deletion_keys()
    parent_idx = lengths_to_run_ids(segments.lengths)
    # Keys missing from `lists` get index -1, which selects the default values appended below.
    address_index = pd.Index(gather(lists, "addresses", np.uint64))
    segment_idx, deletion_idx = (
        address_index.get_indexer(compute_bucket_addresses(keys, buckets))
        for keys in (segments.keys, deletion_keys)
    )
    segment_counts, deletion_counts = (
        np.append(gather(lists, name, np.float32), 0)
        for name in ("segments", "deletions")
    )
    min_doc_ids = np.append(gather(lists, "least", np.int64), _NO_ID)

    exact_hits = np.maximum(segment_counts[segment_idx] - 1, 0)
    superset_hits = deletion_counts[segment_idx]
    subset_hits = segment_counts[deletion_idx]
    units = allocate_segment_units(
        segments,
        exact_hits,
        superset_hits + np.bincount(parent_idx, subset_hits, len(segment_idx)),
    )
    rows = segments.sets[segments.stays]
    is_resident = segments.resident[segments.stays]
    is_exact_probe = (units > 0) & (exact_hits > 0)
    anchors = doc_ids.copy()
    np.minimum.at(
        anchors, rows[is_exact_probe], min_doc_ids[segment_idx[is_exact_probe]]
    )
    # Posting lists for deletions are keyed by the bitwise complement of the key.
    probes = _collect_keys_per_set(
        len(doc_ids),
        (rows, segments.keys, is_exact_probe),
        (rows, ~segments.keys, (units > 1) & (superset_hits > 0)),
        (rows[parent_idx], deletion_keys, (units > 1)[parent_idx] & (subset_hits > 0)),
    )
    postings = _collect_keys_per_set(
        len(doc_ids),
        (rows, segments.keys, is_resident & (segment_idx >= 0)),
        (
            rows[parent_idx],
            ~deletion_keys,
            is_resident[parent_idx] & (deletion_idx >= 0),
        ),
    )
    set_columns = {
        "copies": gather(sheet, "copies", np.int64),
        "size": sets.sizes,
        "shingles": to_binary(*sets),
    }
    return pa.table(
        {"doc_id": doc_ids}
        | set_columns
        | {"anchor": anchors, "probes": probes, "postings": postings}
    )


def _collect_keys_per_set(
    num_sets: int, *selections: tuple[np.ndarray, np.ndarray, np.ndarray]
) -> pa.Array:
    """Collect the selected keys into one list per set. Each selection is a (set indices, keys, mask) tuple."""
    rows = np.concatenate([rows[mask] for rows, _, mask in selections])
    keys = np.concatenate([keys[mask] for _, keys, mask in selections])
    return to_lists(
        keys[np.argsort(rows, kind="stable")],
        lengths_to_offsets(np.bincount(rows, minlength=num_sets)),
    )
