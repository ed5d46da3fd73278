"""Tests for PII detection and redaction. All names, numbers, addresses and keys are synthetic."""

import random

import numpy as np
import pytest

from streamguard.llm.pii.model import estimate_reliabilities
from streamguard.llm.pii.spans import find_pii_spans, redact
from tests.llm.brute_force import find_base_pii_spans
from tests.llm.support import index_by_id, documents

PII_EXAMPLES = {
    "name": ("Please ask Mr. {} about it.", "Peter Quill"),
    "ssn": ("Their SSN is {}.", "219-09-9999"),
    "iban": ("Pay to {} today.", "DE89 3704 0044 0532 0130 00"),
    "secret": ('Set token = "{}" there.', "0b96a8c8d79c4a5085c919698889f59b72ab7bb6"),
    "local_phone": ("Call me at {} later.", "(212) 555-0142"),
    "short_card": ("The card {} expired.", "3782 822463 10005"),
}
NON_PII_TEXTS = [
    "See commit 0b96a8c8d79c4a5085c919698889f59b72ab7bb6 for the GNU General Public License.",
    "The The The order 1234567890123 has serial 000-12-3456, made in New Zealand.",
    "Version 1.2.3 came out in 2019, for 12.50 or 300.1.2.3.",
    "",
    None,
]


def test_base_spans_match_reference_patterns(spark):
    rng = random.Random(0)
    fragments = [
        *"@@..-- +()_%😀\n",
        "a",
        "b.c",
        "7",
        "255",
        "0256",
        "1.2",
        "4111",
        "1111",
        "4111111111111111",
        "+49 30",
    ]
    texts = ["".join(rng.choices(fragments, k=60)) for _ in range(600)] + [
        "a@b.c_d@e.f",
        "0000000000001.2.3.4",
    ]
    spans_df = find_pii_spans(documents(spark, list(enumerate(texts)))).filter("base")
    expected = [
        (doc_id, *span)
        for doc_id, text in enumerate(texts)
        for span in find_base_pii_spans(text)
    ]
    assert sorted(
        spans_df.select("doc_id", "kind", "start", "end").collect()
    ) == sorted(expected)
    assert {span[1] for span in expected} == {"email", "ip", "card", "phone"}


def test_classifier_adds_pii_spans_without_false_positives(spark):
    texts = (
        [template.format(value) for template, value in PII_EXAMPLES.values()]
        + NON_PII_TEXTS
        + ["+1 (212) 555-0142"]
    )
    spans = find_pii_spans(
        documents(spark, [*enumerate(texts), (0, texts[0]), (None, "a@b.org")])
    ).collect()
    expected = [(kind, value) for kind, (_, value) in PII_EXAMPLES.items()] + [
        ("phone", texts[-1])
    ]
    assert sorted(
        (span.kind, texts[span.doc_id][span.start : span.end]) for span in spans
    ) == sorted(expected)


def test_long_repetitive_input_does_not_overflow_stack_or_hang(spark):
    texts = [
        "7" * 300_000,
        "1 " * 200_000,
        "a" * 300_000,
        "a@" + "b." * 100_000 + "c",
        "1.2.3.4 " * 20_000,
    ]
    counts_df = (
        find_pii_spans(documents(spark, list(enumerate(texts))))
        .groupBy("doc_id")
        .count()
    )
    assert index_by_id(counts_df, "count") == {3: (1,), 4: (20_000,)}


def test_redaction(spark):
    docs_df = documents(
        spark, [(1, "😀 a@10.0.0.1 and 10.0.0.2!"), (2, "clean"), (3, None)]
    )
    redacted = index_by_id(redact(docs_df, find_pii_spans(docs_df)), "text")
    assert redacted == {1: ("😀 [EMAIL] and [IP]!",), 2: ("clean",), 3: ("",)}


def test_no_documents(spark):
    assert find_pii_spans(documents(spark, [])).isEmpty()


def test_reliabilities_are_recovered_without_labels():
    rng = np.random.default_rng(0)
    true_labels = np.where(rng.random(20_000) < 0.3, 1, -1)[:, None]
    reliabilities = np.array([0.95, 0.85, 0.75, 0.55])
    votes = np.where(
        rng.random((20_000, 4)) < reliabilities, true_labels, -true_labels
    ) * (rng.random((20_000, 4)) < 0.8)
    assert estimate_reliabilities(votes, np.ones(20_000), 0.3)[0] == pytest.approx(
        reliabilities, abs=0.06
    )
