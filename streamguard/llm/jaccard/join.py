"""Cluster near-duplicate documents with a Jaccard similarity self-join, without materializing the matching pairs.

Identical shingle sets are deduplicated first. The index in `index.py` then determines which posting lists each
remaining set probes. Sets with the same anchor are salted into bounded probe groups (the `team` column), which are
compared with their candidates in bounded blocks. Each block emits only link counts and a spanning forest, so a large
cluster is spread across many tasks and its pairs never become rows. Pairs within the dense core of such a cluster
(see `cores.py`) are skipped entirely.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    size,
    when,
    xxhash64,
)

from streamguard.cluster import checkpoint
from streamguard.llm.arrays import from_binary
from streamguard.llm.corpus import select_texts, exclude_documents
from streamguard.llm.jaccard import index
from streamguard.llm.jaccard.cores import find_cores, compute_core_links
from streamguard.llm.jaccard.pigeonhole import SimilarityConfig
from streamguard.llm.jaccard.sets import (
    ShingleSets,
    compute_intersection_sizes,
    find_component_roots,
)
from streamguard.operators.graph import connected_components
from streamguard.operators.joins import Sized, lookup_join, materialize

# Approximate limits on the number of shingles and sets on each side of a block.
_BLOCK_SHINGLES = 1 << 18
_BLOCK_SETS = 1 << 9

_GROUP_KEYS = ("anchor", "team")


def cluster_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each document's `doc_id`, `n_shingles`, `component_id` (the minimum ID in its cluster) and `n_links`.

    Text is tokenized on ASCII whitespace and ASCII letters are lowercased. No matching pair (link) is missed, and every
    link is verified against the full sets of 64-bit shingle hashes. Exact duplicates and tight clusters take linear
    time. A loose cluster, where some pairs match and others fall just below the threshold, takes quadratic time.

    A text shorter than the shingle width produces one shingle. A null text or one without words produces none and
    matches nothing. Rows with the same ID are counted once.
    """
    texts = select_texts(docs)
    summary = checkpoint(index.summarize_shingle_sets(texts, similarity))
    by_digest = summary.filter(col("size") > 0).groupBy("digest")
    duplicate_groups = materialize(
        by_digest.agg(
            F.min("doc_id").alias("leader"), count("*").alias("copies")
        ).filter(col("copies") > 1)
    )
    members = lookup_join(summary, duplicate_groups, "digest", "left").select(
        "doc_id",
        "size",
        coalesce("leader", "doc_id").alias("leader"),
        coalesce("copies", lit(1)).alias("copies"),
    )
    leaders = members.filter(col("doc_id") == col("leader")).select("doc_id", "copies")
    candidates = materialize(
        leaders.join(
            index.find_candidate_documents(texts, summary, similarity), "doc_id", "semi"
        )
    )
    indexed = checkpoint(
        index.build_probes_and_postings(
            lookup_join(texts, candidates, "doc_id"), similarity
        )
    )
    components = _assign_components(checkpoint(_verify_candidates(indexed, similarity)))
    return lookup_join(members, components, "leader", "left").select(
        "doc_id",
        col("size").alias("n_shingles"),
        coalesce("component_id", "leader").alias("component_id"),
        (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the minimum ID in each cluster, preserving all columns."""
    return exclude_documents(
        docs,
        cluster_near_duplicates(docs, similarity).filter(
            col("doc_id") != col("component_id")
        ),
    )


def _verify_candidates(indexed: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each matched `doc_id` per block, with its `links` count and spanning tree `root` in that block."""
    skewed_anchors = _compute_skew_splits(
        indexed.filter(size("probes") > 0), ["anchor"]
    )
    sets = lookup_join(indexed, skewed_anchors, "anchor", "left").withColumn(
        "team", _salted_partition_id("team")
    )
    if not skewed_anchors.count:
        return _compared(
            sets.drop("parts").withColumn("core", lit(None).cast("bigint")), similarity
        )
    skewed_sets = sets.filter(isnotnull("parts"))
    cores = find_cores(skewed_sets, skewed_sets.filter(col("team") == 0), similarity)
    sets = lookup_join(
        sets.drop("parts"), cores.reshaped(cores.rows.drop("copies")), "doc_id", "left"
    )
    probe_group_id = when(isnull("core"), col("team")).otherwise(-1 - col("team"))
    return _compared(sets.withColumn("team", probe_group_id), similarity).union(
        compute_core_links(cores)
    )


def _candidates(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the `doc_id` and `size` of the sets in each probe group's posting lists, excluding its own core."""
    size_bounds = F.min("size").alias("smallest"), F.max("size").alias("largest")
    exploded_probes = sets.withColumn("list", explode("probes")).withColumnRenamed(
        "core", "own_core"
    )
    probes = checkpoint(
        exploded_probes.groupBy("list", *_GROUP_KEYS, "own_core").agg(*size_bounds)
    )
    postings = sets.select(explode("postings").alias("list"), "doc_id", "size", "core")
    core_postings = postings.filter(isnotnull("core"))
    probed_cores = probes.join(core_postings.select("list", "core").distinct(), "list")
    core_candidates = probed_cores.filter(
        ~col("core").eqNullSafe(col("own_core"))
    ).join(core_postings, ["list", "core"])
    candidates = probes.join(postings.filter(isnull("core")), "list").unionByName(
        core_candidates
    )
    size_filter = (100 * col("size") >= similarity.percent * col("smallest")) & (
        col("size") <= col("largest")
    )
    return (
        candidates.filter(size_filter).select(*_GROUP_KEYS, "doc_id", "size").distinct()
    )


def _compared(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Split each probe group's candidates into blocks, replicate the group to every block, and verify the blocks."""
    candidates = checkpoint(_candidates(sets, similarity))
    blocks = _compute_skew_splits(candidates, _GROUP_KEYS)
    block_ids = explode(sequence(lit(0), coalesce("parts", lit(1)) - 1))
    probe_side = lookup_join(
        sets.filter(size("probes") > 0), blocks, _GROUP_KEYS, "left"
    ).withColumn("block", block_ids)
    index_side = lookup_join(candidates, blocks, _GROUP_KEYS, "left").select(
        *_GROUP_KEYS, _salted_partition_id("block").alias("block"), "doc_id"
    )
    index_side = index_side.join(sets.select("doc_id", "copies", "shingles"), "doc_id")
    sides = (
        side.select(
            *_GROUP_KEYS,
            "block",
            lit(side is probe_side).alias("asks"),
            "doc_id",
            "copies",
            "shingles"
        )
        for side in (probe_side, index_side)
    )
    verify = partial(_verify_block, similarity)
    return (
        DataFrame.union(*sides)
        .groupBy(*_GROUP_KEYS, "block")
        .applyInArrow(
            lambda block: verify(block), "doc_id bigint, links bigint, root bigint"
        )
    )


def _compute_skew_splits(sets: DataFrame, keys: Sequence[str]) -> Sized:
    """Return the number of splits (`parts`) for each group of sets too large for one side of a block."""
    weight = F.sum(
        least(
            greatest("size", lit(_BLOCK_SHINGLES // _BLOCK_SETS)), lit(_BLOCK_SHINGLES)
        )
    )
    num_parts = ceil(weight / _BLOCK_SHINGLES).alias("parts")
    return materialize(sets.groupBy(*keys).agg(num_parts).filter(col("parts") > 1))


def _salted_partition_id(salt: str) -> Column:
    return pmod(xxhash64(lit(salt), "doc_id"), coalesce("parts", lit(1)))


def _verify_block(similarity: SimilarityConfig, block: pa.Table) -> pa.Table:
    """Verify a block's pairs, counting a pair only if its larger set (by size, then ID) is on the probe side."""
    is_probe = block["asks"].to_numpy()
    left, right = (
        ShingleSets(*from_binary(block["shingles"].filter(mask), np.uint64))
        for mask in (is_probe, ~is_probe)
    )
    doc_ids, nodes = np.unique(block["doc_id"].to_numpy(), return_inverse=True)
    rows, columns = np.nonzero(
        similarity.links(
            compute_intersection_sizes(left, right), left.sizes[:, None], right.sizes
        )
    )
    src = nodes[is_probe][rows]
    dst = nodes[~is_probe][columns]
    size_diff = left.sizes[rows] - right.sizes[columns]
    is_canonical = (size_diff > 0) | ((size_diff == 0) & (src > dst))
    src, dst = src[is_canonical], dst[is_canonical]

    copies, links = np.zeros((2, len(doc_ids)), np.int64)
    copies[nodes] = block["copies"].to_numpy()
    np.add.at(links, src, copies[dst])
    np.add.at(links, dst, copies[src])
    roots = doc_ids[find_component_roots(len(doc_ids), src, dst)]
    return pa.table(
        {
            "doc_id": doc_ids[links > 0],
            "links": links[links > 0],
            "root": roots[links > 0],
        }
    )


def _assign_components(verified: DataFrame) -> Sized:
    """Return each matched `leader` with its total `links` count and its `component_id`."""
    components = connected_components(
        verified.select(col("doc_id").alias("a"), col("root").alias("b"))
    ).rows
    component_ids = materialize(
        components.groupBy("component").agg(F.min("node").alias("component_id"))
    )
    assignments = lookup_join(components, component_ids, "component").select(
        col("node").alias("leader"), "component_id"
    )
    link_counts = verified.groupBy(col("doc_id").alias("leader")).agg(
        F.sum("links").alias("links")
    )
    return materialize(link_counts.join(assignments, "leader"))
