"""Tests for the shared handling of null, duplicate and invalid rows, and for tokenization and token hashing."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from streamguard.llm.corpus import (
    resolve_binary_labels,
    select_texts,
    exclude_documents,
)
from streamguard.llm.words import tokenize_alphanumeric, tokenize_whitespace
from tests.llm.support import CONFLICTING_COLUMN_NAMES, index_by_id, documents, table


def extract_tokens(words):
    tokens = [
        words.data[start : start + length].decode()
        for start, length in zip(words.starts, words.lengths)
    ]
    return [tokens[start:stop] for start, stop in zip(words.bounds, words.bounds[1:])]


def test_select_texts_deduplicates_by_doc_id(spark):
    docs = documents(
        spark,
        [(1, "a"), (1, "b"), (1, None), (2, None), (None, "c"), (3, "d"), (3, "d")],
    )
    assert index_by_id(select_texts(docs), "text") == {1: ("b",), 2: ("",), 3: ("d",)}


def test_exclude_documents_preserves_all_columns(spark):
    docs = documents(spark, [(1, "a"), (2, None), (2, None), (3, "c")])
    filtered = exclude_documents(docs, docs.filter("doc_id <> 2"))
    assert filtered.dtypes == docs.dtypes
    assert filtered.collect() == [(2, None, "en", "web", *CONFLICTING_COLUMN_NAMES)]


def test_ignores_non_binary_labels(spark):
    rows = [(1, 0), (1, 1), (2, 0), (2, None), (3, 7), (None, 1)]
    labels = table(spark, rows, {"doc_id": pa.int64(), "toxic": pa.int32()})
    assert index_by_id(resolve_binary_labels(labels, "toxic"), "label") == {
        1: (1,),
        2: (0,),
    }


@settings(deadline=None)
@given(
    st.lists(st.text("aAbÉ\0 \t\n\x0b\x1c\xa0", max_size=40), min_size=1, max_size=6)
)
def test_hashes_are_equal_iff_tokens_are_equal(texts):
    words = tokenize_whitespace(pa.array(["cut off", *texts])[1:])
    expected = [
        re.findall(r"[^\x20\x09-\x0D]+", text.replace("A", "a")) for text in texts
    ]
    assert extract_tokens(words) == expected
    all_tokens = sum(expected, [])
    assert (
        len(set(zip(all_tokens, words.hashes())))
        == len(set(all_tokens))
        == len(np.unique(words.hashes()))
    )


def test_tokenize_alphanumeric_normalizes_case_and_punctuation():
    texts = pa.array(["“Große” ÉTÉ\xa0a1—b!!", "", "GROSSE"])
    assert extract_tokens(tokenize_alphanumeric(texts)) == [
        ["grosse", "été", "a1", "b"],
        [],
        ["grosse"],
    ]
    assert extract_tokens(
        tokenize_alphanumeric(pa.array(["a, b!!"]), punctuation=True)
    ) == [["a", ",", "b", "!!"]]
