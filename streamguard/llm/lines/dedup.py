"""Line deduplication using a partition-based edit distance join.

Exact duplicates are grouped by a 128-bit hash. To find near duplicates, the segment and probe keys of all lines go
through a packed shuffle that identifies the few candidate lines. Only those are shuffled by key with their text, and
hot keys are split into tiles of bounded size. Candidate pairs are generated only within a tile.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    make_valid_utf8,
    md5,
    pmod,
    posexplode,
    regexp_count,
    sequence,
    size,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from streamguard.cluster import checkpoint
from streamguard.llm.arrays import (
    lengths_to_offsets,
    lengths_to_run_ids,
    concat_ranges,
    find_run_offsets,
    mix64,
    slice_by_weight,
)
from streamguard.llm.corpus import select_texts
from streamguard.llm.exchange import (
    compute_bucket_addresses,
    choose_bucket_count,
    gather,
    rank_and_count_occurrences,
    scatter,
)
from streamguard.llm.lines.edits import (
    Lines,
    EditTolerance,
    banded_edit_distances,
    build_segment_keys,
)
from streamguard.llm.words import split_text_batches
from streamguard.operators.joins import Sized, lookup_join, materialize
from streamguard.operators.ranking import top_n_per_group

_CHUNK_BYTES = 2 << 20
# Approximate limits on the number of characters and lines on each side of a tile.
_TILE_CHARS = 1 << 19
_TILE_LINES = 1 << 10
_PAIR_BATCH_SIZE = 1 << 20

_DUPLICATE_SCHEMA = (
    "doc_id bigint, line_no int, first_doc_id bigint, first_line_no int, edits int"
)


def find_duplicate_lines(
    docs: DataFrame, tolerance: EditTolerance = EditTolerance()
) -> DataFrame:
    """Return each duplicate line's `doc_id` and `line_no`, its earlier match's position, and the `edits` between them.

    Lines are split on line feeds, numbered from 0, and ordered by document ID, then line number. An exact duplicate
    points to its first occurrence, which in turn points to its earliest preceding near duplicate, if any. No two
    unreported lines are therefore near duplicates. An edit inserts, deletes or substitutes one code point.

    Blank lines are never duplicates, so null and empty texts produce no rows. Rows with the same ID are counted once.
    """
    return _find_duplicates(select_texts(docs), tolerance)


def dedup_lines(
    docs: DataFrame, tolerance: EditTolerance = EditTolerance()
) -> DataFrame:
    """Return each document's `doc_id`, original `n_lines`, `n_exact` and `n_near` counts, and deduplicated `text`.

    A document is kept even if all its lines are removed. Null text is treated as empty text, which has one blank line.
    """
    texts = select_texts(docs)
    counts = count_if(col("edits") == 0).alias("n_exact"), count_if(
        col("edits") > 0
    ).alias("n_near")
    duplicates_by_doc = _find_duplicates(texts, tolerance).groupBy("doc_id")
    removals = materialize(
        duplicates_by_doc.agg(collect_list("line_no").alias("cut"), *counts)
    )

    def join_retained_lines(lines: Column) -> Column:
        line_nos = array_except(sequence(lit(0), size(lines) - 1), "cut")
        return array_join(transform(line_nos, lambda line_no: lines[line_no]), "\n")

    deduped_text = when(
        isnotnull("cut"), transform(array(split("text", "\n")), join_retained_lines)[0]
    )
    n_lines = (regexp_count("text", lit("\n")) + 1).cast("bigint").alias("n_lines")
    joined = lookup_join(texts, removals, "doc_id", "left").fillna(
        0, ["n_exact", "n_near"]
    )
    return joined.select(
        "doc_id",
        n_lines,
        "n_exact",
        "n_near",
        coalesce(deduped_text, "text").alias("text"),
    )


def _find_duplicates(texts: DataFrame, tolerance: EditTolerance) -> DataFrame:
    exploded = texts.select(
        "doc_id",
        posexplode(split(make_valid_utf8("text"), "\n")).alias("line_no", "text"),
    )
    position = _line_position("doc_id", "line_no")
    lines = exploded.where(col("text").rlike(r"\S")).select(
        position, "text", xxhash64("text").alias("hash")
    )

    hashed = materialize(lines.select("place", unhex(md5("text")).alias("digest")))
    groups = hashed.rows.groupBy("digest").agg(
        F.min("place").alias("first"), F.count("*").alias("copies")
    )
    first_occurrences = materialize(groups.where(col("copies") > 1).drop("copies"))
    exact_duplicates = lookup_join(hashed.rows, first_occurrences, "digest").where(
        col("place") != col("first")
    )

    candidates = lookup_join(
        lines, _find_candidate_lines(lines, hashed.count, tolerance), "hash", "semi"
    )
    distinct_lines = checkpoint(
        candidates.groupBy("text").agg(F.min("place").alias("place"))
    )
    near_duplicates = _find_near_duplicates(distinct_lines, tolerance).select(
        "place.*", "first.*", "edits"
    )
    duplicates = near_duplicates.union(
        exact_duplicates.select("place.*", "first.*", lit(0))
    )
    return duplicates.toDF(
        "doc_id", "line_no", "first_doc_id", "first_line_no", "edits"
    )


def _line_position(doc_id: str, line_no: str) -> Column:
    return struct(col(doc_id).alias("doc_id"), col(line_no).alias("line_no")).alias(
        "place"
    )


def _find_candidate_lines(
    lines: DataFrame, count: int, tolerance: EditTolerance
) -> Sized:
    """Return the `hash` of every line that probes another line's segment or has a segment probed by another line."""
    buckets = choose_bucket_count(
        lines.sparkSession, count * (tolerance.max_edits + 1) ** 3 // 2
    )
    packed = lines.select("text", "hash").mapInArrow(
        partial(_scatter_segment_keys, tolerance, buckets),
        "bucket bigint, tags binary, hashes binary",
    )
    return materialize(
        packed.groupBy("bucket")
        .applyInArrow(_find_bucket_candidates, "hash bigint")
        .distinct()
    )


def _scatter_segment_keys(
    tolerance: EditTolerance, buckets: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Route each key to its bucket, setting the tag's lowest bit for indexed segments.

    To keep hot segments from skewing a bucket, a key that is frequent within a chunk is emitted only once. Its lines
    are marked as candidates with tag 0 and bucketed by line hash instead.
    """
    for chunk in split_text_batches(batches, _CHUNK_BYTES):
        hashes, first_indices = np.unique(chunk["hash"].to_numpy(), return_index=True)
        keys, rows, is_indexed = build_segment_keys(
            Lines.of(chunk["text"].take(first_indices)), tolerance
        )
        keys = keys >> 1 << 1 | is_indexed
        ranks, counts = rank_and_count_occurrences(keys)
        should_emit = (counts < 4) | (ranks == 0)
        hot_line_hashes = hashes[np.unique(rows[counts >= 4])]
        addresses = compute_bucket_addresses(
            np.concatenate([keys[should_emit], mix64(hot_line_hashes) << 32]), buckets
        )
        yield scatter(
            addresses >> 32,
            tags=addresses.astype(np.uint32),
            hashes=np.concatenate([hashes[rows[should_emit]], hot_line_hashes]),
        )


def _find_bucket_candidates(bucket: pa.Table) -> pa.Table:
    tags = gather(bucket, "tags", np.uint32)
    hashes = gather(bucket, "hashes", np.int64)
    key_ids, unique_keys = pd.factorize(tags >> 1)
    representative_hashes = np.empty(len(unique_keys), np.int64)
    representative_hashes[key_ids] = hashes
    is_indexed, has_multiple_lines = np.zeros((2, len(unique_keys)), bool)
    is_indexed[key_ids[tags & 1 == 1]] = True
    has_multiple_lines[key_ids[hashes != representative_hashes[key_ids]]] = True
    return pa.table(
        {
            "hash": np.unique(
                hashes[(is_indexed & has_multiple_lines)[key_ids] | (tags == 0)]
            )
        }
    )


def _find_near_duplicates(lines: DataFrame, tolerance: EditTolerance) -> DataFrame:
    """Return each near duplicate's position (`place`), its earliest preceding match (`first`), and their `edits`.

    `lines` must be distinct. Lines under a hot key are first compared with that key's earliest few lines. A line that
    matches one of those cannot have an earlier match under the same key, so a dense group takes linear time. Only the
    unresolved lines are compared with all lines for the key.
    """
    schema = "key bigint, indexed boolean, length bigint, place struct<doc_id: bigint, line_no: int>"
    keys = lines.mapInArrow(partial(_emit_segment_keys, tolerance), schema)
    grids = _compute_tile_grids(keys)
    hot_keys = materialize(grids.rows.where(col("rows") > 1).select("key"))
    if not hot_keys.count:
        return _select_earliest_match(_compared(keys, grids, lines, tolerance))

    hot_entries = checkpoint(lookup_join(keys, hot_keys, "key", "semi"))
    earliest_lines = top_n_per_group(
        hot_entries.select("key", col("place").alias("line")),
        ["key"],
        ["line"],
        _TILE_LINES // 4,
    )
    hot_entries = lookup_join(
        hot_entries,
        materialize(
            earliest_lines.groupBy("key").agg(F.max("line").alias("last_of_few"))
        ),
        "key",
    )
    first_pass_keys = hot_entries.withColumn(
        "indexed", col("place") <= col("last_of_few")
    )
    first_pass_matches = materialize(
        _select_earliest_match(
            _compared(
                first_pass_keys, _compute_tile_grids(first_pass_keys), lines, tolerance
            )
        )
    )
    is_unresolved = coalesce("first", "place") > col("last_of_few")
    remaining_keys = (
        lookup_join(hot_entries, first_pass_matches, "place", "left")
        .withColumn("indexed", is_unresolved)
        .select(*keys.columns)
    )
    remaining_keys = remaining_keys.union(
        lookup_join(lookup_join(keys, grids, "key", "semi"), hot_keys, "key", "anti")
    )
    return _select_earliest_match(
        first_pass_matches.rows.union(
            _compared(
                remaining_keys, _compute_tile_grids(remaining_keys), lines, tolerance
            )
        )
    )


def _select_earliest_match(matches: DataFrame) -> DataFrame:
    return (
        matches.groupBy("place")
        .agg(F.min(struct("first", "edits")).alias("best"))
        .select("place", "best.*")
    )


def _compute_tile_grids(keys: DataFrame) -> Sized:
    """Return the tile grid's `rows` and `columns` for each `key` with an indexed line and at least one other entry."""
    weight = (
        least(greatest("length", lit(_TILE_CHARS // _TILE_LINES)), lit(_TILE_CHARS))
        / _TILE_CHARS
    )
    num_rows = ceil(F.sum(when(col("indexed"), weight)))
    num_columns = ceil(F.sum(weight))
    grids = keys.groupBy("key").agg(
        num_rows.alias("rows"),
        num_columns.alias("columns"),
        F.count("*").alias("count"),
    )
    return materialize(
        grids.where(isnotnull("rows") & (col("count") > 1)).drop("count")
    )


def _compared(
    keys: DataFrame, grids: Sized, lines: DataFrame, tolerance: EditTolerance
) -> DataFrame:
    """Compare each key's `indexed` lines with all lines for that key, tile by tile."""

    def assign_tiles(is_indexed: bool) -> Column:
        """Return the tiles in an indexed line's grid row or a probe line's grid column."""
        replicated_dim, hashed_dim = (
            ("columns", "rows") if is_indexed else ("rows", "columns")
        )
        hashed_index = pmod(xxhash64("place"), hashed_dim)
        return transform(
            sequence(lit(0), col(replicated_dim) - 1),
            lambda replica_index: struct(
                (hashed_index if is_indexed else replica_index).alias("row"),
                (replica_index if is_indexed else hashed_index).alias("column"),
                lit(is_indexed).alias("indexed"),
            ),
        )

    tiles = inline(
        when(col("indexed"), concat(assign_tiles(True), assign_tiles(False))).otherwise(
            assign_tiles(False)
        )
    )
    entries = (
        lookup_join(keys, grids, "key")
        .join(lines, "place")
        .select("key", "place.*", "text", tiles)
    )
    # Tiles are compute-heavy for their size, so set the partition count explicitly to prevent AQE coalescing.
    num_partitions = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        entries.repartition(num_partitions, "key", "row", "column")
        .groupBy("key", "row", "column")
        .agg(
            collect_list(struct("indexed", "doc_id", "line_no", "text")).alias("lines")
        )
        .select("lines")
        .mapInArrow(partial(_verify_tiles, tolerance), _DUPLICATE_SCHEMA)
        .select(
            _line_position("doc_id", "line_no"),
            _line_position("first_doc_id", "first_line_no").alias("first"),
            "edits",
        )
    )


def _emit_segment_keys(
    tolerance: EditTolerance, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in split_text_batches(batches):
        lines = Lines.of(chunk["text"])
        keys, rows, is_indexed = build_segment_keys(lines, tolerance)
        line_metadata = {
            "length": lines.lengths[rows],
            "place": chunk["place"].take(rows),
        }
        yield pa.record_batch(
            {"key": keys.view(np.int64), "indexed": is_indexed} | line_metadata
        )


def _verify_tiles(
    tolerance: EditTolerance, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tile_sizes = pc.list_value_length(batch["lines"]).to_numpy().astype(np.int64)
        entries = pa.RecordBatch.from_struct_array(batch["lines"].flatten())
        offsets = lengths_to_offsets(tile_sizes)
        text_bytes = np.diff(
            lengths_to_offsets(pc.binary_length(entries["text"]).to_numpy())[offsets]
        )
        for chunk in slice_by_weight(tile_sizes**2 // 4 + text_bytes, _PAIR_BATCH_SIZE):
            yield _find_earliest_near_matches(
                entries[offsets[chunk.start] : offsets[chunk.stop]],
                lengths_to_run_ids(tile_sizes[chunk]),
                tolerance,
            )


def _find_earliest_near_matches(
    entries: pa.RecordBatch, tile_ids: np.ndarray, tolerance: EditTolerance
) -> pa.RecordBatch:
    """Find each line's earliest preceding near duplicate among its candidates in the given tiles."""
    doc_ids = entries["doc_id"].to_numpy()
    line_nos = entries["line_no"].to_numpy()
    order = np.lexsort((line_nos, doc_ids))
    run_offsets = find_run_offsets(doc_ids[order], line_nos[order])
    unique_rows = order[run_offsets[:-1]]
    ranks = np.empty(len(entries), np.int64)
    ranks[order] = lengths_to_run_ids(np.diff(run_offsets))
    lines = Lines.of(entries["text"].take(unique_rows))

    is_indexed = entries["indexed"].to_numpy(zero_copy_only=False)
    starts, stops = (
        np.searchsorted(tile_ids[is_indexed], tile_ids[~is_indexed], side)
        for side in ("left", "right")
    )
    left = np.repeat(ranks[~is_indexed], stops - starts)
    right = ranks[is_indexed][concat_ranges(starts, stops - starts)]
    parities = lines.parities()
    is_candidate = (left != right) & (
        np.bitwise_count(parities[left] ^ parities[right]) <= 4 * tolerance.max_edits
    )
    later = np.maximum(left, right)[is_candidate]
    earlier = np.minimum(left, right)[is_candidate]
    later, earlier = np.divmod(
        np.unique(later * len(unique_rows) + earlier), len(unique_rows)
    )

    # Verify candidates earliest first, in growing batches, so a dense group needs about one comparison per line.
    first_match = np.full(len(unique_rows), -1)
    edits = np.zeros(len(unique_rows), np.int32)
    batch_size = 1
    while len(later):
        in_batch = concat_ranges(0, np.diff(find_run_offsets(later))) < batch_size
        distances = banded_edit_distances(
            lines, later[in_batch], earlier[in_batch], tolerance.max_edits
        )
        allowed_edits = tolerance.edits(
            np.minimum(lines.lengths[later[in_batch]], lines.lengths[earlier[in_batch]])
        )
        matches = np.flatnonzero(distances <= allowed_edits)
        best = matches[find_run_offsets(later[in_batch][matches])[:-1]]
        first_match[later[in_batch][best]], edits[later[in_batch][best]] = (
            earlier[in_batch][best],
            distances[best],
        )
        is_pending = ~in_batch & (first_match[later] < 0)
        later = later[is_pending]
        earlier = earlier[is_pending]
        batch_size = 8 * batch_size

    duplicates = unique_rows[first_match >= 0]
    originals = unique_rows[first_match[first_match >= 0]]
    return pa.record_batch(
        {
            "doc_id": doc_ids[duplicates],
            "line_no": line_nos[duplicates],
            "first_doc_id": doc_ids[originals],
            "first_line_no": line_nos[originals],
            "edits": edits[first_match >= 0],
        }
    )
