"""Tests for mixing sources according to target weights."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, length, lit

from streamguard.llm.mixing import (
    CorpusMix,
    MixConfig,
    cyclic_weights,
    named_weights,
    permute_index,
)
from tests.llm.support import index_by_id, documents


def make_numbered_text(doc_id, word_count):
    """Build a text in which each word encodes its document ID and position."""
    return "\t \n".join(f"{doc_id}:{position}" for position in range(word_count))


# Sources "B", "a" and null have 100, 1000 and 900 words and weights 5, 2 and 1, respectively.
ROWS = [
    *((doc_id, make_numbered_text(doc_id, 10), None, "B") for doc_id in range(10)),
    *((doc_id, make_numbered_text(doc_id, 25), "en", "a") for doc_id in range(10, 50)),
    *[(50, make_numbered_text(50, 900), "en", None)] * 2,
    (51, None, "en", "a"),
    (52, " ", "en", None),
]
RECIPE = MixConfig(
    cyclic_weights([5, 2, 1]),
    total_share=1.5,
    max_epochs=2,
    block_words=16,
    shard_blocks=50,
)


@pytest.fixture(scope="module")
def mix(spark):
    return CorpusMix(
        documents(spark, ROWS).withColumn("n_chars", length("text")), RECIPE
    )


def test_excess_quota_of_small_source_is_redistributed_by_weight(mix):
    report = mix.report().collect()
    assert len(report) == 53 and all(row.taken <= 2 * row.size for row in report)
    assert {row.source: row.target for row in report} == pytest.approx(
        {"B": 200, "a": 5600 / 3, None: 2800 / 3}
    )
    sampled_by_source = {
        source: sum(row.taken for row in report if row.source == source)
        for source in ("B", "a", None)
    }
    assert sampled_by_source == {"B": 200, "a": 1867, None: 933}


def test_blocks_and_documents_contain_sampled_words(mix):
    blocks = mix.blocks().collect()
    docs = mix.documents().collect()
    word_counts = Counter(word for block in blocks for word in block.words)
    assert (
        word_counts == Counter(word for doc in docs for word in doc.text.split())
        and max(word_counts.values()) == 2
    )
    assert Counter(
        int(word.split(":")[0]) for word in word_counts.elements()
    ) == +Counter({row.doc_id: row.taken for row in mix.report().collect()})
    assert sorted(block.shard * 50 + block.slot for block in blocks) == list(
        range(len(blocks))
    )
    assert sum(len(block.words) != 16 for block in blocks) <= 6
    assert all(doc.n_chars == len(doc.text) and doc["size"] == "size" for doc in docs)
    assert all(
        len({block.source for block in blocks if block.shard == shard}) > 1
        for shard in range(3)
    )


def test_mix_is_independent_of_row_order_and_join_strategy(spark, mix, no_broadcasts):
    reordered_mix = CorpusMix(documents(spark, ROWS[::-1]).repartition(5), RECIPE)
    assert Counter(reordered_mix.spans().collect()) == Counter(mix.spans().collect())


def test_unweighted_and_empty_sources_are_not_sampled(spark):
    rows = [(1, "a b c d", "en", "x"), (2, "e f", "en", "y"), (3, "", "en", "z")]
    report_df = CorpusMix(
        documents(spark, rows),
        MixConfig(named_weights({"x": 1, "z": 5}), total_share=9),
    ).report()
    assert index_by_id(report_df, "target", "taken") == {
        1: (4, 4),
        2: (0, 0),
        3: (0, 0),
    }


def test_no_documents(spark):
    empty_mix = CorpusMix(documents(spark, []), RECIPE)
    assert empty_mix.report().isEmpty() and empty_mix.documents().isEmpty()


@pytest.mark.parametrize("size", [1, 2, 97])
def test_permute_index_produces_a_permutation(spark, size):
    positions = [
        row[0]
        for row in spark.range(size)
        .select(permute_index(col("id"), lit(size), lit(3)))
        .collect()
    ]
    assert sorted(positions) == list(range(size)) and (
        size < 3 or positions != sorted(positions)
    )
