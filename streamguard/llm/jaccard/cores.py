"""Linear-time detection of cores: large cliques of near-duplicates in which every pair meets the threshold.

Jaccard distance satisfies the triangle inequality, so all sets within half the maximum distance of a centroid match
each other, however it is chosen. A good centroid is the set of shingles that occur in a majority of the group.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from streamguard.llm.exchange import gather
from streamguard.llm.jaccard.pigeonhole import SimilarityConfig
from streamguard.operators.joins import Sized, lookup_join, materialize


def find_cores(
    candidates: DataFrame, sample: DataFrame, similarity: SimilarityConfig
) -> Sized:
    """Return `doc_id`, `copies` and `core` for the candidate sets that are close to the centroid of their `anchor`.

    Centroids are computed from `sample`, which has a bounded number of sets per anchor. A poor centroid affects
    only performance.
    """
    grouped_sample = sample.select("anchor", "shingles").groupBy("anchor")
    centroids = materialize(
        grouped_sample.applyInArrow(_compute_centroid, "anchor bigint, centre binary")
    )
    joined = lookup_join(
        candidates.select("doc_id", "copies", "anchor", "shingles"), centroids, "anchor"
    )
    return materialize(
        joined.mapInArrow(
            partial(_filter_near_centroid, similarity),
            "doc_id bigint, copies bigint, core bigint",
        )
    )


def compute_core_links(cores: Sized) -> DataFrame:
    """Return each `doc_id` with its number of `links` within its core, and the core's minimum id as `root`."""
    totals = cores.rows.groupBy("core").agg(
        F.sum("copies").alias("total"), F.min("doc_id").alias("root")
    )
    links = (col("total") - col("copies")).alias("links")
    return lookup_join(cores.rows, cores.reshaped(totals), "core").select(
        "doc_id", links, "root"
    )


def _compute_centroid(sample: pa.Table) -> pa.Table:
    shingles, doc_counts = np.unique(
        gather(sample, "shingles", np.uint64), return_counts=True
    )
    return pa.table(
        {
            "anchor": sample["anchor"][:1],
            "centre": [shingles[2 * doc_counts > len(sample)].tobytes()],
        }
    )


def _filter_near_centroid(
    similarity: SimilarityConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def is_near_centroid(shingles: pa.Scalar, centroid: pa.Scalar) -> bool:
        left, right = (
            np.frombuffer(value.as_py(), np.uint64) for value in (shingles, centroid)
        )
        overlap = len(np.intersect1d(left, right, assume_unique=True))
        return 200 * overlap >= (100 + similarity.percent) * (
            len(left) + len(right) - overlap
        )

    for batch in batches:
        mask = pa.array(
            map(is_near_centroid, batch["shingles"], batch["centre"]), pa.bool_()
        )
        yield batch.select(["doc_id", "copies", "anchor"]).filter(mask).rename_columns(
            {"anchor": "core"}
        )
