"""Graph algorithms whose iteration count is logarithmic in chain length.

Edges are undirected, with columns `a` and `b`. The algorithms checkpoint every iteration and run until convergence.
High-degree nodes are safe: neighbours are only aggregated or joined with `lookup_join`, never collected.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from streamguard.operators.joins import Sized, lookup_join, materialize

# Above this many frontiers, the smaller half are compacted to keep query plans small.
_MAX_UNMERGED_PARTS = 16


def connected_components(edges: DataFrame) -> Sized:
    """Return the `component` of each `node` with an edge to another node. The component ID is one of its nodes.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node merges into the neighbour
    with the smallest hash. The graph shrinks by a constant factor per iteration, so the total work is linear. The first
    iteration compares node IDs instead of hashes, which immediately collapses any star centred on its smallest node.
    """
    contractions = []
    remaining_edges = materialize(_canonicalise_edges(edges))
    while remaining_edges.count or not contractions:
        representatives = materialize(
            _choose_representatives(remaining_edges.rows, seed=len(contractions))
        )
        contractions.append(representatives)
        remaining_edges = materialize(
            _canonicalise_edges(
                _relabel(
                    _relabel(remaining_edges.rows, "a", representatives),
                    "b",
                    representatives,
                )
            )
        )

    components = contractions.pop()
    for contraction in reversed(contractions):
        components = materialize(_relabel(contraction.rows, "component", components))
    return components


def nearest_source(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return the nearest `source` and its `distance` for each non-source `node` that can reach one.

    `sources` must have a `node` column; ties go to the smallest source. Chains are first compressed into pointers to
    their endpoints. Candidate distances then propagate along the pointers, one branch point per iteration. Each
    iteration shuffles and writes only its frontier: the nodes whose best candidate just improved.
    """
    initial_best = struct(
        lit(0).cast("bigint").alias("distance"), col("node").alias("source")
    )
    frontier = materialize(
        sources.select("node").distinct().withColumn("best", initial_best)
    )
    pointers = _find_chain_ends(_build_search_edges(edges, frontier))
    visited = [Sized(frontier.rows.limit(0), 0, 0)]
    while frontier.count:
        messages = lookup_join(
            pointers, frontier.reshaped(frontier.rows.toDF("end", "best")), "end"
        )
        candidate = struct(
            (col("best.distance") + col("length")).alias("distance"), "best.source"
        )
        candidates = materialize(
            messages.groupBy("node").agg(F.min(candidate).alias("best"))
        )
        existing = lookup_join(
            _union_sized(visited).rows,
            candidates.reshaped(candidates.rows.select("node")),
            "node",
            "semi",
        )
        combined = existing.withColumn("new", lit(False)).union(
            candidates.rows.withColumn("new", lit(True))
        )
        best_per_node = combined.groupBy("node").agg(
            F.min(struct("best", "new")).alias("winner")
        )
        frontier = (
            materialize(
                best_per_node.filter("winner.new").select("node", "winner.best")
            )
            if candidates.count
            else candidates
        )
        visited.append(frontier)
        if len(visited) > _MAX_UNMERGED_PARTS:
            visited.sort(key=lambda part: -part.count)
            visited[_MAX_UNMERGED_PARTS // 2 :] = [
                materialize(
                    _select_best_per_node(
                        _union_sized(visited[_MAX_UNMERGED_PARTS // 2 :]).rows
                    )
                )
            ]
    return _select_best_per_node(_union_sized(visited).rows).select(
        "node", "best.distance", "best.source"
    )


def _canonicalise_edges(edges: DataFrame) -> DataFrame:
    without_self_loops = edges.filter(col("a") != col("b"))
    return without_self_loops.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _symmetrise_edges(edges: DataFrame) -> DataFrame:
    directed_edges = (
        struct(col(src).alias("node"), col(dst).alias("neighbour"))
        for src, dst in ("ab", "ba")
    )
    return edges.select(inline(array(*directed_edges)))


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    node_key, neighbour_key = (
        xxhash64(lit(seed), column) if seed else col(column)
        for column in ("node", "neighbour")
    )
    candidate = when(node_key < neighbour_key, col("node")).otherwise(col("neighbour"))
    return (
        _symmetrise_edges(edges)
        .groupBy("node")
        .agg(min_by(candidate, least(node_key, neighbour_key)).alias("component"))
    )


def _relabel(df: DataFrame, column: str, components: Sized) -> DataFrame:
    labels = components.reshaped(
        components.rows.select("node", "component").toDF(column, "_label")
    )
    labelled = lookup_join(df, labels, column, "left")
    return labelled.withColumn(column, coalesce("_label", column)).select(*df.columns)


def _build_search_edges(edges: DataFrame, sources: Sized) -> DataFrame:
    """Return directed edges from each `node` to every `neighbour` through which it may reach a source.

    `passing` marks neighbours with exactly one onward edge. Edges out of sources are not needed and no path passes
    through a leaf, so a chain with leaves attached is still treated as a chain.
    """
    directed_edges = materialize(_symmetrise_edges(_canonicalise_edges(edges))).rows
    directed_edges = lookup_join(
        directed_edges, sources.reshaped(sources.rows.select("node")), "node", "anti"
    )
    leaves = materialize(_nodes_with_degree(directed_edges, 1))
    directed_edges = lookup_join(
        directed_edges,
        leaves.reshaped(leaves.rows.toDF("neighbour")),
        "neighbour",
        "anti",
    )
    chain_nodes = materialize(
        _nodes_with_degree(directed_edges, 2).select(
            col("node").alias("neighbour"), lit(True).alias("link")
        )
    )
    flagged_edges = lookup_join(
        directed_edges,
        leaves.reshaped(leaves.rows.withColumn("leaf", lit(True))),
        "node",
        "left",
    )
    is_pass_through = isnotnull("link") & isnull("leaf")
    return lookup_join(flagged_edges, chain_nodes, "neighbour", "left").select(
        "node", "neighbour", is_pass_through.alias("passing")
    )


def _nodes_with_degree(directed_edges: DataFrame, degree: int) -> DataFrame:
    return (
        directed_edges.groupBy("node")
        .count()
        .filter(col("count") == degree)
        .select("node")
    )


def _find_chain_ends(directed_edges: DataFrame) -> DataFrame:
    """For each outgoing edge of a `node`, find the `end` of its chain and the path `length` by pointer jumping.

    `via` is a pointer's first hop and `before` is the node preceding its end. While `passing` is true, the pointer is
    extended by its end's onward pointer, doubling its length. Resolved pointers are not rewritten, and pointers on a
    cycle never resolve.
    """
    pointers = materialize(
        directed_edges.selectExpr(
            "node",
            "neighbour AS via",
            "node AS before",
            "neighbour AS end",
            "1L AS length",
            "passing",
        )
    )
    resolved = []
    while True:
        resolved.append(pointers.reshaped(pointers.rows.filter(~col("passing"))))
        unresolved = pointers.rows.filter("passing")
        if unresolved.count() in (0, pointers.count):
            return _union_sized(resolved).rows.select("node", "end", "length")
        all_pointers = _union_sized([*resolved[:-1], pointers])
        next_pointers = all_pointers.rows.select(
            col("node").alias("end"), struct(*unresolved.columns[1:]).alias("next")
        )
        joined = lookup_join(
            unresolved,
            all_pointers.reshaped(next_pointers),
            "end",
            also=[col("next.via") != col("before")],
        )
        length = (col("length") + col("next.length")).alias("length")
        pointers = materialize(
            joined.select(
                "node", "via", "next.before", "next.end", length, "next.passing"
            )
        )


def _union_sized(parts: Sequence[Sized]) -> Sized:
    combined = reduce(DataFrame.union, (part.rows for part in parts))
    return Sized(
        combined, sum(part.count for part in parts), sum(part.size for part in parts)
    )


def _select_best_per_node(candidates: DataFrame) -> DataFrame:
    return candidates.groupBy("node").agg(F.min("best").alias("best"))
