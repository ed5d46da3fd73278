"""Tests for token files and their directly addressable codes."""

import os
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from streamguard.llm.tokens import codes, encoder
from streamguard.llm.tokens.store import TokenStore
from tests.llm.support import documents, text


def tokenizer_file(name="word_bpe_49k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def make_recording_reader(values, read_sizes=None):
    """Encode `values` and return a reader that appends the size of each read to `read_sizes`."""
    data, read_sizes = b"".join(codes.encode(values)), (
        [] if read_sizes is None else read_sizes
    )
    return codes.CodeReader(
        lambda size, offset: read_sizes.append(size) or data[offset : offset + size]
    )


@settings(deadline=None)
@given(st.integers(0, 3000), st.integers(0, 32), st.data())
def test_codes_round_trip_for_any_range(count, bits, data):
    rng = np.random.default_rng(count)
    values = (
        rng.integers(0, 1 << bits, count) >> rng.integers(0, bits + 1, count)
    ).astype(np.uint32)
    start = data.draw(st.integers(0, count))
    stop = data.draw(st.integers(start, count))
    assert (
        make_recording_reader(values).read(start, stop).tolist()
        == values[start:stop].tolist()
    )


def test_point_lookup_reads_few_bytes_and_small_values_compress_well():
    values = np.minimum(np.random.default_rng(0).zipf(1.3, 100_000), 50_000).astype(
        np.uint32
    )
    read_sizes = []
    assert (
        make_recording_reader(values, read_sizes).read(77_777, 77_778) == values[77_777]
        and sum(read_sizes) < 500
    )
    assert len(codes.find_optimal_widths(values)) > 1 and sum(
        map(len, codes.encode(values))
    ) < 1.2 * len(values)


@pytest.mark.parametrize(
    ("name", "by_word"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_encoder_matches_reference_tokenizer(name, by_word, monkeypatch):
    monkeypatch.setattr(encoder, "_REMEMBERED_BYTES", 3000)
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    fast_encoder = encoder.Encoder(Path(tokenizer_file(name)).read_text())
    assert fast_encoder.by_word == by_word
    fragments = st.sampled_from(
        [*"aZ9^.'sΣİ😀́\xa0\x1c\0 \t\n\x0b\x0c\r", " ^ ", "the", "<|endoftext|>"]
    )

    @settings(deadline=None, max_examples=300)
    @given(
        st.lists(st.lists(fragments, max_size=25).map("".join), min_size=1, max_size=5)
    )
    def assert_token_ids_match(texts):
        token_ids, offsets = fast_encoder(pa.array(["cut off", *texts])[1:])
        expected = [
            tokenizer.encode(body, add_special_tokens=False).ids for body in texts
        ]
        assert [ids.tolist() for ids in np.split(token_ids, offsets[1:-1])] == expected

    assert_token_ids_match()


def test_store_supports_sequential_and_random_access(spark, tmp_path):
    rows = [(doc_id, text(doc_id, 30)) for doc_id in range(60, 0, -1)]
    rows += [(-1, None), (0, ""), (7, "again"), (7, "again"), (99, text(0, 20_000))]
    docs_df = documents(spark, [*rows, (None, "no id")])
    store = TokenStore.write(
        docs_df, str(tmp_path / "a b%"), tokenizer_file(), end_id=1, shard_tokens=500
    )

    tokenizer = Tokenizer.from_file(tokenizer_file())
    sorted_docs = sorted((doc_id, body or "") for doc_id, body in rows)
    token_ids = [
        [*tokenizer.encode(body, add_special_tokens=False).ids, 1]
        for _, body in sorted_docs
    ]
    actual = store.documents().orderBy("start").collect()
    assert [
        (row.doc_id, row.start, row.n_tokens, np.frombuffer(row.ids, "<u4").tolist())
        for row in actual
    ] == [
        (doc_id, start, len(doc_tokens), doc_tokens)
        for (doc_id, _), start, doc_tokens in zip(
            sorted_docs, accumulate(map(len, token_ids), initial=0), token_ids
        )
    ]
    all_tokens = sum(token_ids, [])
    positions_df = spark.range(-97, len(all_tokens) + 200, 97).toDF("position")
    assert (
        sorted(store.tokens_at(positions_df).collect())
        == list(enumerate(all_tokens))[::97]
    )
    with pytest.raises(FileExistsError):
        TokenStore.write(docs_df, str(tmp_path / "a b%"), tokenizer_file(), end_id=1)


def test_no_documents(spark, tmp_path):
    assert (
        TokenStore.write(
            documents(spark, []), str(tmp_path / "none"), tokenizer_file(), 1
        )
        .documents()
        .isEmpty()
    )
