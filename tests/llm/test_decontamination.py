"""Tests for benchmark decontamination."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from streamguard.llm.decontamination.search import (
    SearchConfig,
    find_benchmark_matches,
    drop_contaminated,
)
from streamguard.llm.decontamination.simhash import (
    MAX_WINDOW,
    HammingIndex,
    compute_fingerprints,
)
from tests.llm.support import index_by_id, documents, generate_prose, table, text

ITEM_SCHEMA = {"item_id": pa.int64(), "text": pa.string()}
INSTRUCTION = text("instruction", 35)
ITEMS = [
    (1, text("one", 14)),
    (2, text("two", 50)),
    (2, text("two", 50)),
    (3, text("long", 400)),
    (4, "Zwölf boxing wizards"),
    (None, text("nameless", 20)),
    (5, None),
    (6, "?!"),
    *((10 + i, f"{INSTRUCTION} {text(i, 8)}") for i in range(20)),
]


@pytest.mark.parametrize(
    "search",
    [SearchConfig(), SearchConfig(shard_passages=16)],
    ids=["one shard", "three shards"],
)
def test_matches_only_contaminated_documents(spark, search):
    edited = generate_prose("two", 50)
    edited[20] = "changed"
    rows = [
        (1, f"{text('before', 40_000)} {ITEMS[0][1]} {text('after', 9)}"),
        (2, "!! ".join(generate_prose("two", 50)).upper()),
        (3, f"{text('start', 7)} {' '.join(edited)} {text('end', 30)}"),
        (4, " ".join(generate_prose("long", 400)[150:260])),
        (5, "A dozen, or “zwölf”, boxing wizards."),
        (6, ITEMS[5][1]),
        (6, ITEMS[5][1]),
        (7, " ".join(generate_prose("two", 50)[:-2])),
        (20, f"{INSTRUCTION} {text('other question', 30)}"),
        (21, " ".join(sorted(generate_prose("two", 50)))),
        (22, " ".join(generate_prose("one", 14)[:7])),
        (23, " ".join(generate_prose("one", 14)[7:])),
        (24, None),
        (25, ""),
    ]
    matches = find_benchmark_matches(
        documents(spark, rows), table(spark, ITEMS, ITEM_SCHEMA), search
    )
    assert index_by_id(matches, "item_id", "similarity") == {
        1: (1, 1),
        2: (2, 1),
        3: (2, pytest.approx(41 / 46)),
        4: (3, 1),
        5: (4, 1),
        6: (None, 1),
        7: (2, pytest.approx(44 / 46)),
    }
    assert index_by_id(matches, "first_word")[1] == (40_000,)


def make_shingles(words, width):
    return {
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    }


def expected_window_matches(texts, items, search):
    """Compute each match's similarity and word offset by comparing every window of every text with every item."""
    widths = [min(search.shingle_words, len(item)) for item in items]
    item_freq = Counter(
        shingle
        for item, width in zip(items, widths)
        for shingle in make_shingles(item, width)
    )
    best_matches = {}
    for item_id, (item, width) in enumerate(zip(items, widths)):
        weights = {
            shingle: math.log1p(len(items) / item_freq[shingle])
            for shingle in make_shingles(item, width)
        }
        for doc_id, words in enumerate(texts):
            windows = (
                words[start : start + len(item)]
                for start in range(max(len(words) - len(item), 0) + 1)
            )
            overlaps = (
                sum(weights.get(shingle, 0) for shingle in make_shingles(window, width))
                for window in windows
            )
            scores = [
                round(overlap / sum(weights.values()), 12) for overlap in overlaps
            ]
            if max(scores) >= search.threshold:
                best_matches[doc_id, item_id] = (
                    pytest.approx(max(scores)),
                    scores.index(max(scores)),
                )
    return best_matches


def actual_window_matches(spark, texts, items, search):
    docs, benchmark = (list(enumerate(map(" ".join, rows))) for rows in (texts, items))
    matches = find_benchmark_matches(
        documents(spark, docs), table(spark, benchmark, ITEM_SCHEMA), search
    )
    return {
        (row.doc_id, row.item_id): (row.similarity, row.first_word)
        for row in matches.collect()
    }


def test_matches_brute_force_on_truncated_and_edited_items(spark):
    # The benchmark items and their truncated and edited variants are synthetic.
    items = [generate_prose(size, size) for size in range(14, 64, 3)]
    texts = []
    for item in items:
        min_words, mid = math.ceil(0.8 * (len(item) - 4)) + 4, len(item) // 2
        truncated = [
            item[:min_words],
            item[-min_words:],
            item[: min_words - 1],
            item[: round(0.85 * len(item))],
        ]
        edited = [
            item[:mid] + generate_prose("edit", added) + item[mid + removed :]
            for removed, added in [(3, 3), (2, 0), (0, 2)]
        ]
        texts += [
            generate_prose("before", 15) + variant + generate_prose("after", 15)
            for variant in truncated + edited
        ]
    expected = expected_window_matches(texts, items, SearchConfig())
    assert len(texts) / 2 < len(expected) < len(texts)
    assert actual_window_matches(spark, texts, items, SearchConfig()) == expected


def test_short_document_matches_longer_item_on_high_idf_shingles(spark):
    items = [
        generate_prose("instruction", 20) + generate_prose(seed, 43)
        for seed in range(50)
    ]
    texts = [generate_prose(7, 43), generate_prose("instruction", 20)]
    actual = actual_window_matches(spark, texts, items, SearchConfig())
    assert list(actual) == [(0, 7)] and actual == expected_window_matches(
        texts, items, SearchConfig()
    )


@pytest.mark.parametrize(
    "search",
    [
        SearchConfig(),
        SearchConfig(threshold=0.3),
        SearchConfig(shingle_words=2, threshold=1),
    ],
)
def test_matches_brute_force_with_repeated_shingles(spark, search):
    rng = random.Random(1)
    items = [rng.choices("ab", k=size) for size in [1, 2, 3, 4, 5, 6, 9, 9, 14, 30, 63]]
    texts = [rng.choices("ab", k=size) for size in [*range(70), 5000]]
    assert actual_window_matches(
        spark, texts, items, search
    ) == expected_window_matches(texts, items, search)


def test_handles_empty_corpus_or_benchmark(spark):
    assert (
        drop_contaminated(
            documents(spark, [(1, "some words")]), table(spark, [], ITEM_SCHEMA)
        ).count()
        == 1
    )
    assert drop_contaminated(
        documents(spark, []), table(spark, ITEMS, ITEM_SCHEMA)
    ).isEmpty()


@pytest.mark.parametrize("size", [1, 2, 15, MAX_WINDOW - 1, MAX_WINDOW])
def test_fingerprint_is_bitwise_majority_of_word_hashes(size):
    windows = np.random.default_rng(size).integers(0, 1 << 64, (50, size), np.uint64)
    windows[0] = windows[0, 0]
    bit_counts = np.unpackbits(windows.view(np.uint8).reshape(50, size, 8), axis=2).sum(
        axis=1
    )
    assert (
        compute_fingerprints(windows)
        == np.packbits(2 * bit_counts >= size, axis=1).view(np.uint64).ravel()
    ).all()


@pytest.mark.parametrize("radius", [0, 3, 6, 11])
def test_hamming_index_finds_all_fingerprints_within_radius(radius):
    rng = np.random.default_rng(radius)
    fingerprints = rng.integers(0, 1 << 64, 40, np.uint64).repeat(2)
    noise = (
        np.packbits(rng.random((5000, 64)) < (radius + 0.5) / 64, axis=1)
        .view(np.uint64)
        .ravel()
    )
    probes = rng.choice(fingerprints, 5000) ^ noise
    expected = np.nonzero(np.bitwise_count(probes[:, None] ^ fingerprints) <= radius)
    index = HammingIndex(fingerprints, radius)
    assert len(expected[0]) > 1000 and np.array_equal(index.search(probes), expected)
    assert set(expected[0]) <= set(index.possible(probes)) != set(range(5000))
