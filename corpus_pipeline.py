"""Pipeline from raw documents to token files: filter, deduplicate, decontaminate, mix and tokenize.

Each stage takes the Spark session, the output of the previous stage, and the directory of the corpus tables.

Edge cases: the first four stages drop rows with a null id, treat rows that share an id as one document, and pass
through all columns regardless of their names or nulls. Texts are read in full, however long. A null or empty text is
never considered a duplicate or contaminated, and is excluded from the mix. The last stage tokenizes every row, since
the mix repeats documents on purpose. Empty tables give an empty result; empty labels or an empty benchmark remove
nothing.
"""

from pyspark.sql import DataFrame, SparkSession

from streamguard.cluster import new_work_dir
from streamguard.llm.corpus import read_table
from streamguard.llm.decontamination.search import drop_contaminated
from streamguard.llm.jaccard.join import drop_near_duplicates
from streamguard.llm.mixing import CorpusMix
from streamguard.llm.queries import MIX_CONFIG, compute_token_digests
from streamguard.llm.toxicity.scoring import drop_toxic


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the `labels` table."""
    return drop_toxic(docs, read_table(spark, sf_dir, "labels"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain text from an item in the `benchmark` table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample, truncate and drop documents so that every source meets its target word count."""
    return CorpusMix(docs, MIX_CONFIG).documents()


def write_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token ids of every row, and return each row's position, length and checksum from the written files."""
    return compute_token_digests(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("source_mix", mix_sources),
    ("token_ids", write_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, writing each output to the shared directory and reading it back."""
    work_dir = new_work_dir(spark, "pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{work_dir}/{name}")
        docs = spark.read.parquet(f"{work_dir}/{name}")
    return docs
