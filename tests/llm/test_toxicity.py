"""Tests for the toxicity filter. The toxic words are made up."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import struct

from streamguard.llm.toxicity.network import NetworkConfig, ToxicityClassifier
from streamguard.llm.toxicity.scoring import (
    TrainingConfig,
    calibrate_thresholds,
    drop_toxic,
    score_toxicity,
)
from tests.llm.support import index_by_id, documents, table, text

LABEL_SCHEMA = {"doc_id": pa.int64(), "toxic": pa.int32()}


def test_detects_toxic_words_anywhere_in_unlabelled_texts(spark, no_broadcasts):
    labelled = [
        (doc_id, text(doc_id, 30) + " gronk" * (doc_id % 4 == 0), None)
        for doc_id in range(200)
    ]
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(200)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (999, 1),
    ]
    long_text = text(-1, 60_000)
    unlabelled = [
        (300, f"{long_text} GRONK!"),
        (301, long_text),
        (302, None),
        (303, ""),
        *[(304, "Gronk")] * 2,
        (None, "gronk"),
    ]
    docs_df = documents(spark, labelled + unlabelled)
    rows = index_by_id(
        score_toxicity(
            docs_df, table(spark, labels, LABEL_SCHEMA), TrainingConfig(40, 15_000)
        ),
        "score",
        "rejected",
    )
    assert {doc_id for doc_id, (_, rejected) in rows.items() if rejected} == {
        *range(0, 200, 4),
        300,
        304,
    }
    assert len(rows) == 205 and all(0 <= score <= 1 for score, _ in rows.values())


def test_wider_filters_learn_word_order():
    phrases = ["go away", "away go", "go", "away"]
    texts = [f"{text(i, 4)} {phrases[i % 4]} {text(-i, 4)}" for i in range(1200)]
    labels = (np.arange(1200) % 4 == 0).astype(int)
    classifier = ToxicityClassifier(
        pa.array(texts[:1000]), labels[:1000], np.ones(1000), NetworkConfig(epochs=20)
    )
    assert (
        (classifier.chances(pa.array(texts[1000:])) >= 0.5) == labels[1000:]
    ).mean() > 0.95


def test_detects_unseen_inflection_by_prefix():
    texts = [text(i, 20) + f" zorg{text(-i, 1)}" * (i % 4 == 0) for i in range(400)]
    classifier = ToxicityClassifier(
        pa.array(texts), (np.arange(400) % 4 == 0).astype(int), np.ones(400)
    )
    inflected_score, clean_score = classifier.chances(
        pa.array([f"{text('new', 20)} zorgy", f"{text('new', 20)} zoo"])
    )
    assert inflected_score > 0.5 > clean_score


def test_score_is_independent_of_other_texts_in_batch():
    texts = [text(i, 9) + " gronk" * (i % 2) for i in range(40)]
    classifier = ToxicityClassifier(pa.array(texts), np.arange(40) % 2, np.ones(40))
    batch = ["gronk", "", texts[0], texts[1], "?!"]
    individual_scores = [classifier.chances(pa.array([body]))[0] for body in batch]
    assert classifier.chances(pa.array(batch)) == pytest.approx(
        individual_scores, rel=1e-4
    )


def test_thresholds_are_calibrated_per_language(spark):
    rows = [
        ("low", 0.05, 0),
        ("low", 0.305, 1),
        (None, 0.705, 0),
        (None, 0.9, 1),
        ("even", 0.0, 0),
        ("even", 1.0, 1),
    ]
    schema = {"lang": pa.string(), "score": pa.float64(), "label": pa.int8()}
    labelled_df = table(spark, rows * 2 + [("rare", 0.1, 1)], schema)
    thresholds_df = calibrate_thresholds(
        labelled_df.withColumn("language", struct("lang")), 2
    ).select("language.lang", "threshold")
    assert dict(thresholds_df.collect()) == {"low": 0.3, None: 0.71, "even": 0.5}


@pytest.mark.parametrize("labels", [[], [(1, 1)]], ids=["no labels", "one label"])
def test_keeps_all_documents_when_a_label_class_is_missing(spark, labels):
    assert (
        drop_toxic(
            documents(spark, [(1, "a"), (2, "b")]), table(spark, labels, LABEL_SCHEMA)
        ).count()
        == 2
    )


def test_training_on_empty_texts():
    classifier = ToxicityClassifier(pa.array(["", ""]), np.array([0, 1]), np.ones(2))
    assert 0 < classifier.chances(pa.array(["any"]))[0] < 1


def test_no_documents(spark):
    assert score_toxicity(
        documents(spark, []), table(spark, [(1, 1), (2, 0)], LABEL_SCHEMA)
    ).isEmpty()
