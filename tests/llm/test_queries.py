"""Validate corpus queries on the sample tables against reference SQL, brute force or held-out labels."""

import os
import zlib
from base64 import b32encode
from collections import Counter
from hashlib import sha1, sha256

import duckdb
import numpy as np
import pytest
from tokenizers import Tokenizer

from streamguard.llm import queries
from streamguard.llm.statements import get_reference_sql
from tests.llm.brute_force import find_base_pii_spans
from tests.llm.support import index_by_id, read_sample_column
from tests.losses import losing_shuffles
from tests.support import get_query_plan


@pytest.fixture
def sample(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture
def texts(data_root):
    return read_sample_column(data_root, "documents", "text")


@pytest.mark.parametrize("query", [queries.exact_dedup, queries.near_duplicates])
def test_matches_reference_sql(spark, sample, query):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample}/documents.parquet").create_view("documents")
        expected = connection.sql(get_reference_sql(query.__name__))
        result_df = query(spark, sample)
        assert result_df.columns == expected.columns and sorted(
            result_df.collect()
        ) == sorted(expected.fetchall())


@pytest.mark.parametrize(
    "query", [queries.near_duplicates, queries.source_mix, queries.token_ids]
)
def test_results_are_unchanged_after_shuffle_output_loss(
    spark, data_root, no_broadcasts, query
):
    folder = str(data_root / "sf0.001")
    with losing_shuffles(spark):
        actual = query(spark, folder).collect()
    assert sorted(actual) == sorted(query(spark, folder).collect())


def test_decontamination(spark, sample, texts, data_root):
    benchmark_items = [
        item.casefold()
        for item in read_sample_column(data_root, "benchmark", "text").values()
    ]
    expected = {
        doc_id: (sum(item in text.casefold() for item in benchmark_items),)
        for doc_id, text in texts.items()
    }
    assert index_by_id(queries.decontamination(spark, sample), "n_items") == expected


def test_source_mix(spark, sample, texts):
    mix_df = queries.source_mix(spark, sample)
    rows = mix_df.collect()
    sampled_by_source = Counter()
    for row in rows:
        sampled_by_source[row.source] += row.taken
    assert {row.doc_id: row.size for row in rows} == {
        doc_id: len(text.encode().split()) for doc_id, text in texts.items()
    }
    assert all(
        row.taken <= 2 * row.size
        and abs(sampled_by_source[row.source] - row.target) <= 0.5
        for row in rows
    )
    assert sampled_by_source.total() == pytest.approx(
        1.5 * sum(row.size for row in rows), abs=10
    )
    assert not any(
        operator in get_query_plan(mix_df)
        for operator in ("Python", "Arrow", "Cartesian", "NestedLoop")
    )


def test_token_ids(spark, sample, texts):
    tokenizer = Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{queries.TOKENIZER_FILE}"
    )
    expected = {}
    start = 0
    for doc_id in sorted(texts):
        token_ids = np.array(
            [*tokenizer.encode(texts[doc_id], add_special_tokens=False).ids, 1], "<u4"
        )
        expected[doc_id] = start, len(token_ids), zlib.crc32(token_ids)
        start += len(token_ids)
    assert (
        index_by_id(queries.token_ids(spark, sample), "start", "n_tokens", "ids_crc32")
        == expected
    )


def test_quality_selection_on_held_out_labels(spark, sample, data_root, tmp_path):
    (tmp_path / "documents.parquet").symlink_to(f"{sample}/documents.parquet")
    spark.read.parquet(f"{sample}/labels.parquet").filter(
        "doc_id % 3 > 0"
    ).write.parquet(f"{tmp_path}/labels.parquet")
    sampling_keys = index_by_id(queries.quality_selection(spark, str(tmp_path)), "key")
    labels = read_sample_column(data_root, "labels", "quality").items()
    low_quality_keys, high_quality_keys = (
        np.array(
            [
                sampling_keys[doc_id]
                for doc_id, label in labels
                if label == target_label and doc_id % 3 == 0
            ]
        )
        for target_label in (0, 1)
    )
    assert (high_quality_keys > low_quality_keys.T).mean() > 0.9


def test_personal_data(spark, sample, texts):
    actual = index_by_id(
        queries.personal_data(spark, sample),
        "n_email",
        "n_ip",
        "n_card",
        "n_phone",
        "base_sha256",
        "spans",
    )
    assert set(actual) == set(texts)
    for doc_id, (*counts, digest, spans) in actual.items():
        base_spans = find_base_pii_spans(texts[doc_id])
        serialized_base = ",".join(":".join(map(str, span)) for span in base_spans)
        assert counts == [
            sum(span[0] == kind for span in base_spans)
            for kind in ("email", "ip", "card", "phone")
        ]
        assert digest == sha256(
            serialized_base.encode()
        ).hexdigest() and spans.startswith(serialized_base)
        added_kinds = [
            span.split(":")[0]
            for span in spans[len(serialized_base) :].split(",")
            if span
        ]
        assert added_kinds == ["secret"] * texts[doc_id].lower().count('token = "')


def test_warc_round_trip(spark, sample, data_root):
    expected, first_id_by_html = {}, {}
    for page_id, html in sorted(read_sample_column(data_root, "pages", "html").items()):
        first_id = first_id_by_html.setdefault(html, page_id)
        payload = html.encode()
        record_fields = (
            ("response", None) if first_id == page_id else ("revisit", first_id)
        )
        expected[page_id] = (
            len(payload),
            b32encode(sha1(payload).digest()).decode(),
            *record_fields,
        )
    result_df = queries.warc_round_trip(spark, sample)
    assert (
        index_by_id(
            result_df, "payload_bytes", "payload_digest", "record_type", "refers_to"
        )
        == expected
    )


def test_toxicity_on_held_out_labels(spark, data_root):
    predictions = index_by_id(
        queries.toxicity(spark, str(data_root / "sf0.1")), "held_out", "predicted"
    )
    assert all(
        held_out == (zlib.crc32(b"%d" % doc_id) % 5 == 0)
        for doc_id, (held_out, _) in predictions.items()
    )
    labels = read_sample_column(data_root, "labels", "toxic", "sf0.1")
    confusion_matrix = Counter(
        (label, predictions[doc_id][1])
        for doc_id, label in labels.items()
        if predictions[doc_id][0]
    )
    assert (
        confusion_matrix[1, 1]
        >= 0.85 * (confusion_matrix[1, 1] + confusion_matrix[1, 0])
        and confusion_matrix[0, 1] <= 0.01 * confusion_matrix[0, 0]
    )
