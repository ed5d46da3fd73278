"""Tests for line deduplication."""

import random

import numpy as np
import pyarrow as pa
import pytest

from streamguard.llm.lines import dedup
from streamguard.llm.lines.dedup import dedup_lines, find_duplicate_lines
from streamguard.llm.lines.edits import Lines, EditTolerance, banded_edit_distances
from tests.llm import brute_force
from tests.llm.support import index_by_id, documents, text


def apply_random_edits(rng, line, num_edits, alphabet="abé😀"):
    for _ in range(num_edits):
        position = rng.randrange(len(line) + 1)
        line = (
            line[:position]
            + rng.choice(["", *alphabet])
            + line[position + rng.randrange(2) :]
        )
    return line


def make_corpus():
    rng = random.Random(0)
    base_lines = [
        "".join(rng.choices("abcdé ", k=length))
        for length in (3, 15, 16, 17, 31, 33, 47, 49, 60)
    ] + ["a" * 50]
    lines = [
        apply_random_edits(rng, rng.choice(base_lines), rng.randrange(6))
        for _ in range(300)
    ] + ["", " \r"] * 5
    rng.shuffle(lines)
    return {doc_id: "\n".join(lines[doc_id::40]) for doc_id in range(40)} | {
        -1: None,
        -2: "",
    }


def test_duplicate_lines_match_brute_force(spark):
    texts = make_corpus()
    duplicates_df = find_duplicate_lines(
        documents(spark, [*texts.items(), (3, texts[3]), (None, texts[4])])
    )
    assert sorted(duplicates_df.collect()) == brute_force.repeated_lines(texts, 3, 16)


def test_custom_tolerance_with_small_tiles_matches_brute_force(
    spark, no_broadcasts, monkeypatch
):
    monkeypatch.setattr(dedup, "_TILE_LINES", 4)
    duplicates_df = find_duplicate_lines(
        documents(spark, list(make_corpus().items())), EditTolerance(4, 3)
    )
    assert sorted(duplicates_df.collect()) == brute_force.repeated_lines(
        make_corpus(), 4, 3
    )


def test_removes_duplicate_lines_and_keeps_blank_lines(spark):
    long_line = text(0, 5000)
    rows = [
        (1, f"Menu\n\n{long_line}\nMenu"),
        (2, f"Menus\n\nx{long_line[:-1]}\nOwn"),
        (3, "Menu"),
        (4, None),
    ]
    assert index_by_id(
        dedup_lines(documents(spark, rows)), "n_lines", "n_exact", "n_near", "text"
    ) == {
        1: (4, 1, 0, f"Menu\n\n{long_line}"),
        2: (4, 0, 1, "Menus\n\nOwn"),
        3: (1, 1, 0, ""),
        4: (1, 0, 0, ""),
    }


def test_dense_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    def compare_spy(keys, grids, *args):
        tile_counts.append(
            grids.rows.selectExpr("zeroifnull(sum(rows * columns))").first()[0]
        )
        return original_compare(keys, grids, *args)

    tile_counts = []
    original_compare = dedup._compared
    monkeypatch.setattr(dedup, "_compared", compare_spy)
    docs_df = spark.range(10_000, 40_000).selectExpr(
        "id AS doc_id", f"concat('{text(0, 9)} ', id) AS text"
    )
    assert find_duplicate_lines(docs_df).count() == 29_999 and sum(tile_counts) < 200


def test_no_documents(spark):
    assert dedup_lines(documents(spark, [])).isEmpty()


@pytest.mark.parametrize("limit", [0, 1, 3, 15])
def test_banded_edit_distances_match_brute_force(limit):
    rng = random.Random(limit)
    originals = [
        "".join(rng.choices("ab", k=rng.choice([0, 2, 9, 30, 80]))) for _ in range(400)
    ]
    edited = [
        apply_random_edits(rng, line, rng.randrange(2 * limit + 3))
        for line in originals
    ]
    actual = banded_edit_distances(
        Lines.of(pa.array(originals + edited)),
        np.arange(400),
        np.arange(400, 800),
        limit,
    )
    expected = [
        min(brute_force.edit_distance(*pair), limit + 1)
        for pair in zip(originals, edited)
    ]
    assert np.minimum(actual, limit + 1).tolist() == expected
