"""Tests for importance resampling."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from streamguard.llm.quality import is_in_top_k, importance_resample
from tests.llm.support import index_by_id, documents, generate_prose, text


def test_excludes_low_quality_documents_and_scores_edge_cases(spark):
    high_quality = [(i, text(i, 100)) for i in range(100)]
    low_quality = [(100 + i, "### ".join(generate_prose(-i, 100))) for i in range(20)]
    edge_cases = [
        (200, None),
        (201, ""),
        (202, "two words"),
        (202, "two words"),
        (203, text(0, 50_000)),
        (None, "no id"),
    ]
    result_df = importance_resample(
        documents(spark, high_quality + low_quality + edge_cases),
        documents(spark, high_quality[:50]),
        0.8,
        buckets=64,
    )
    rows = index_by_id(result_df, "n_grams", "log_weight", "selected")
    assert sum(row[2] for row in rows.values()) == round(0.8 * 124)
    assert not any(rows[doc_id][2] for doc_id, _ in low_quality)
    assert rows[200][:2] == rows[201][:2] == (0, 0) and (
        rows[202][0],
        rows[203][0],
    ) == (3, 99_999)


def test_documents_are_sampled_in_proportion_to_weight(spark):
    docs_df = spark.range(60_000).selectExpr(
        "id AS doc_id", "if(id % 2 = 0, 'heads', 'tails') AS text"
    )
    result_df = importance_resample(
        docs_df, docs_df.filter("doc_id % 2 = 0 OR doc_id % 6 = 1"), share=0.02
    )
    assert result_df.filter("doc_id = 0").first().log_weight == pytest.approx(
        np.log(0.75 / (30_001 / 70_000)), abs=0.01
    )
    assert result_df.filter("selected").selectExpr("avg(doc_id % 2)").first()[
        0
    ] == pytest.approx(0.25, abs=0.04)


@pytest.mark.parametrize(
    ("k", "values"),
    [(0, 500), (1, 500), (1234, 500), (4999, 10**9), (5000, 500), (2000, 1)],
)
def test_top_k_is_exact_with_ties(spark, k, values):
    df = spark.range(5000).select(
        col("id").alias("doc_id"), (F.hash("id") % values).cast("double").alias("key")
    )
    expected = df.orderBy(desc("key"), "doc_id").limit(k).collect()
    assert sorted(df.filter(is_in_top_k(df, k, collect_limit=5)).collect()) == sorted(
        expected
    )


def test_empty_tables(spark):
    docs_df = documents(spark, [(1, "a"), (2, "b c")])
    empty_df = documents(spark, [])
    assert sorted(
        index_by_id(
            importance_resample(docs_df, empty_df, 0.5), "log_weight", "selected"
        ).values()
    ) == [(0, 0), (0, 1)]
    assert importance_resample(empty_df, docs_df, 0.5).isEmpty()
