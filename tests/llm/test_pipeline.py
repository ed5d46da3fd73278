"""Stage-by-stage tests of the corpus pipeline on synthetic cases. The toxic word is made up."""

from collections import Counter

import pyarrow as pa

import corpus_pipeline
from tests.llm.support import documents, table, text


def write_corpus(spark, folder, docs, labels, benchmark_items):
    documents(spark, docs).write.parquet(f"{folder}/documents.parquet")
    table(spark, labels, {"doc_id": pa.int64(), "toxic": pa.int32()}).write.parquet(
        f"{folder}/labels.parquet"
    )
    table(
        spark, benchmark_items, {"item_id": pa.int64(), "text": pa.string()}
    ).write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean = [
        (doc_id, text(doc_id, 60), "en", f"source{doc_id % 2}") for doc_id in range(60)
    ]
    edge_cases = [
        (70, None, None, None),
        (71, ""),
        (72, text(72, 20_000), None, None),
        clean[0],
        (None, "no id"),
    ]
    toxic = [(doc_id, f"{text(doc_id, 30)} gronk") for doc_id in range(100, 130)]
    duplicates = [(200, clean[1][1]), (201, clean[2][1] + " more")]
    contaminated = [(300, f"{text(300, 30)} {text('item', 20)} {text(301, 30)}")]
    labels = [(doc_id, 0) for doc_id in range(40)] + [
        (doc_id, 1) for doc_id in range(100, 120)
    ]
    folder = write_corpus(
        spark,
        tmp_path,
        clean + edge_cases + toxic + duplicates + contaminated,
        labels,
        [(1, text("item", 20))],
    )

    input_df = docs_df = spark.read.parquet(f"{folder}/documents.parquet")
    ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_df.dtypes
        stage(spark, docs_df, folder).write.parquet(f"{folder}/{name}")
        docs_df = spark.read.parquet(f"{folder}/{name}")
        ids_by_stage[name] = Counter(row.doc_id for row in docs_df.collect())

    retained_ids = Counter([*range(60), 70, 71, 72])
    assert ids_by_stage["toxicity"] == retained_ids + Counter([200, 201, 300])
    assert ids_by_stage["near_duplicates"] == retained_ids + Counter([300])
    assert ids_by_stage["decontamination"] == retained_ids
    assert (
        ids_by_stage["token_ids"]
        == ids_by_stage["source_mix"]
        == Counter([*range(60), 72] * 2)
    )


def test_empty_tables(spark, tmp_path):
    result_df = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [], []))
    assert (
        result_df.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
        and result_df.isEmpty()
    )
