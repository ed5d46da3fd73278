"""Validate the graph algorithms against a reference breadth-first search."""

import random
from collections import defaultdict

import pytest

from streamguard.operators.graph import connected_components, nearest_source
from streamguard.operators.joins import materialize
from tests.support import assert_rows_equal, make_dataframe, rows_of


@pytest.fixture(scope="module")
def graph():
    """Return edges and sources for small random graphs, a long path, cycles with and without a source, a ladder and a star."""
    rng = random.Random(1)
    edges = [
        (base + rng.randrange(12), base + rng.randrange(12))
        for base in range(0, 4000, 20)
        for _ in range(13)
    ]
    edges += [(node, node + 1) for node in range(5000, 5300)]
    edges += [
        (base + step, base + (step + 1) % 41)
        for base in (6000, 6100)
        for step in range(41)
    ]
    edges += [(node, node + step) for node in range(7000, 7008) for step in (1, 2)]
    edges += [(8000, node) for node in range(8001, 9000)]
    return edges, {*rng.sample(range(4000), 400), 5000, 6000, 7000, 8500, 8400, 99999}


def build_adjacency(edges):
    neighbours = defaultdict(set)
    for a, b in edges:
        if a != b:
            neighbours[a].add(b)
            neighbours[b].add(a)
    return neighbours


def search(neighbours, sources):
    """Map each reachable node to (distance, nearest source) using BFS, breaking ties by smallest source ID."""
    visited = frontier = {source: (0, source) for source in sources}
    while frontier:
        candidates = [
            (distance + 1, source, neighbour)
            for node, (distance, source) in frontier.items()
            for neighbour in neighbours[node]
        ]
        frontier = {
            neighbour: (distance, source)
            for distance, source, neighbour in sorted(candidates, reverse=True)
            if neighbour not in visited
        }
        visited = visited | frontier
    return visited


def test_connected_components(spark, graph):
    edges, _ = graph
    nodes_by_component = defaultdict(set)
    for node, component in rows_of(
        connected_components(make_dataframe(spark, "a bigint, b bigint", edges)).rows
    ):
        nodes_by_component[component].add(node)
    neighbours = build_adjacency(edges)
    assert set().union(*nodes_by_component.values()) == set(neighbours)
    assert all(
        nodes == set(search(neighbours, [component]))
        for component, nodes in nodes_by_component.items()
    )


def test_nearest_source(spark, graph):
    edges, sources = graph
    result_df = nearest_source(
        make_dataframe(spark, "a bigint, b bigint", edges),
        make_dataframe(spark, "node bigint", list(zip(sources))),
    )
    expected = search(build_adjacency(edges), sources)
    assert_rows_equal(
        result_df,
        [(node, *nearest) for node, nearest in expected.items() if node not in sources],
    )


def test_iterations_on_branching_graph_materialize_only_the_frontier(
    spark, monkeypatch
):
    def materialize_spy(df):
        row_counts.append((materialized := materialize(df)).count)
        return materialized

    row_counts = []
    monkeypatch.setattr("streamguard.operators.graph.materialize", materialize_spy)
    diamond_edges = [
        (endpoint, 100 * branch + i)
        for i in range(9)
        for branch in (1, 2)
        for endpoint in (i, i + 1)
    ]
    leaf_edges = [(0, leaf) for leaf in range(1000, 3000)]
    result_df = nearest_source(
        make_dataframe(spark, "a bigint, b bigint", diamond_edges + leaf_edges),
        spark.range(1).toDF("node"),
    )
    assert rows_of(result_df.filter("node < 100")) == [
        (node, 2 * node, 0) for node in range(1, 10)
    ]
    assert max(row_counts[-16:]) < 10
