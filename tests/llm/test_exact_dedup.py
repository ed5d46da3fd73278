"""Tests for exact deduplication."""

from hashlib import sha256

import pytest

from streamguard.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.llm.support import index_by_id, documents

LONG_TEXT = "word " * 200_000
ROWS = [
    (1, "a"),
    (2, "A"),
    (3, "a"),
    (3, "a"),
    (4, None),
    (5, ""),
    (6, "a "),
    (7, LONG_TEXT),
    (8, LONG_TEXT + "."),
    (9, LONG_TEXT),
]


@pytest.mark.parametrize("hash_bits", [128, 0], ids=["full hash", "all hashes collide"])
def test_only_byte_identical_texts_are_duplicates(spark, no_broadcasts, hash_bits):
    result = find_exact_duplicates(
        documents(spark, [*ROWS, (None, "a")]), hash_bits=hash_bits
    )
    texts = {doc_id: text or "" for doc_id, text in ROWS}
    groups = {
        doc_id: [other_id for other_id in texts if texts[other_id] == text]
        for doc_id, text in texts.items()
    }
    assert index_by_id(result, "keep_id", "group_size", "kept", "text_sha256") == {
        doc_id: (
            group[0],
            len(group),
            group[0] == doc_id,
            sha256(texts[doc_id].encode()).hexdigest(),
        )
        for doc_id, group in groups.items()
    }


def test_keep_largest_retains_largest_id_per_group(spark):
    assert set(
        index_by_id(drop_exact_duplicates(documents(spark, ROWS), keep="largest"))
    ) == {2, 3, 5, 6, 8, 9}


def test_handles_empty_corpus(spark):
    assert find_exact_duplicates(documents(spark, [])).isEmpty()
