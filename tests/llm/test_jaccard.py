"""Tests for the Jaccard similarity self-join."""

import random

import numpy as np
import pytest

from streamguard.llm.arrays import lengths_to_offsets, lengths_to_run_ids, mix64
from streamguard.llm.jaccard import join
from streamguard.llm.jaccard.join import cluster_near_duplicates
from streamguard.llm.jaccard.pigeonhole import SimilarityConfig, allocate_segment_units
from streamguard.llm.jaccard.sets import (
    ShingleSets,
    compute_intersection_sizes,
    find_component_roots,
)
from tests.llm import brute_force
from tests.llm.support import index_by_id, documents, generate_prose, text


def make_shingle_sets(groups):
    shingles = [np.sort(mix64(np.array(list(group)) + 1)) for group in groups]
    return ShingleSets(
        np.concatenate(shingles),
        lengths_to_offsets(np.array([len(group) for group in groups])),
    )


def make_near_duplicate_chains():
    """Build chains of edited texts of varying length, with similarities above and below any threshold."""
    rng, texts = random.Random(0), []
    for seed, word_count in enumerate(
        [1, 4, 5, 8, 9, 13, 20, 33, 47, 60, 85, 130, 200, 320] * 3
    ):
        words = generate_prose(seed, word_count)
        for step in range(rng.randrange(2, 12)):
            texts.append(" ".join(words))
            position = rng.choice([0, len(words), rng.randrange(len(words) + 1)])
            inserted = generate_prose(
                f"{seed}.{step}", rng.randrange(2 + word_count // 6)
            )
            words = words[:position] + inserted + words[position + rng.randrange(2) :]
    boilerplate = [
        text("shared", 80) + " " + text(f"own {seed}", seed % 25) for seed in range(60)
    ]
    edge_cases = [
        None,
        "",
        " \n",
        "",
        "A b",
        "a\tB",
        "É",
        "é",
        text(1, 30_000),
        text(1, 25_000),
        text(1, 19_000),
    ]
    texts += boilerplate + edge_cases + [texts[30]] * 20
    rng.shuffle(texts)
    return dict(enumerate(texts, -5))


def test_clusters_and_link_counts_match_brute_force(spark):
    texts = make_near_duplicate_chains()
    clusters_df = cluster_near_duplicates(
        documents(spark, [*texts.items(), (7, texts[7]), (None, texts[8])])
    )
    assert index_by_id(
        clusters_df, "n_shingles", "component_id", "n_links"
    ) == brute_force.cluster_by_jaccard(texts)


def test_custom_config_with_small_blocks_matches_brute_force(
    spark, no_broadcasts, monkeypatch
):
    monkeypatch.setattr(join, "_BLOCK_SETS", 8)
    texts = make_near_duplicate_chains()
    clusters_df = cluster_near_duplicates(
        documents(spark, list(texts.items())), SimilarityConfig(2, 55)
    )
    assert index_by_id(
        clusters_df, "n_shingles", "component_id", "n_links"
    ) == brute_force.cluster_by_jaccard(texts, 2, 55)


def test_dense_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    def candidates_spy(sets, similarity):
        candidate_counts.append(
            (candidates_df := original_candidates(sets, similarity)).count()
        )
        return candidates_df

    candidate_counts = []
    original_candidates = join._candidates
    monkeypatch.setattr(join, "_candidates", candidates_spy)
    near_duplicates_df = spark.range(20_000).selectExpr(
        "id AS doc_id", f"concat('{text(0, 60)} ', id) AS text"
    )
    outlier_df = spark.range(-1, 0).selectExpr("id", f"'{text(0, 52)}'")
    counts_df = (
        cluster_near_duplicates(near_duplicates_df.union(outlier_df))
        .groupBy("component_id", "n_links")
        .count()
    )
    assert (
        counts_df.collect() == [(-1, 20_000, 20_001)] and candidate_counts[0] < 25_000
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, "")]], ids=["no documents", "no words"]
)
def test_empty_input_produces_no_links(spark, rows):
    assert index_by_id(
        cluster_near_duplicates(documents(spark, rows)), "component_id"
    ) == {row[0]: (row[0],) for row in rows}


@pytest.mark.parametrize("percent", [50, 80, 95, 100])
def test_every_allocation_finds_pair_at_threshold(percent):
    rng = np.random.default_rng(percent)
    for union_size in range(1, 400):
        symmetric_diff_size = union_size - -(-union_size * percent // 100)
        smaller_only_count = rng.integers(symmetric_diff_size // 2 + 1)
        values = rng.choice(10**9, union_size, replace=False)
        segments = SimilarityConfig(5, percent).cut(
            make_shingle_sets(
                [
                    values[smaller_only_count:],
                    values[: union_size - symmetric_diff_size + smaller_only_count],
                ]
            )
        )
        units = allocate_segment_units(segments, *rng.random((2, len(segments.keys))))
        assert (np.bincount(segments.stays, units) == segments.units).all()

        is_probe = segments.sets[segments.stays] == 0
        segment_ids = lengths_to_run_ids(segments.lengths)
        deletion_keys = segments.deletion_keys()
        is_indexed = ~is_probe & segments.resident[segments.stays]
        probe_keys = {
            *segments.keys[is_probe & (units > 0)],
            *deletion_keys[(is_probe & (units > 1))[segment_ids]],
        }
        deletion_matches = set(segments.keys[is_probe & (units > 1)]) & set(
            deletion_keys[is_indexed[segment_ids]]
        )
        assert probe_keys & set(segments.keys[is_indexed]) or deletion_matches


def test_intersections_of_frequent_and_rare_shingles():
    rng = random.Random(1)
    groups = [
        {*rng.sample(range(20), 10), *rng.sample(range(3000), 40)} for _ in range(130)
    ]
    left, right = groups[:70], groups[70:]
    assert compute_intersection_sizes(
        make_shingle_sets(left), make_shingle_sets(right)
    ).tolist() == [[len(a & b) for b in right] for a in left]


def test_component_root_is_smallest_reachable_node():
    assert find_component_roots(
        7, np.array([6, 5, 4, 3]), np.array([4, 6, 1, 2])
    ).tolist() == [0, 1, 2, 2, 1, 1, 1]
