"""Cluster-based collaborative filtering: recommend products viewed by senders with similar interests.

Clusters (the `taste` column) are communities in the bipartite sender-product graph, found by label propagation
(Raghavan, Albert and Kumara, 2007). The number of clusters grows with the shop. Every step is a join or an aggregation
over observed sender-product pairs, so nothing is quadratic in products per sender or senders per product.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    log,
    log1p,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from streamguard.cluster import checkpoint
from streamguard.functions.numbers import finite_or_null
from streamguard.operators.joins import lookup_join, materialize
from streamguard.operators.ordered import running_aggregate
from streamguard.operators.ranking import top_n_per_group

# Every sender also belongs to the global cluster, the fallback when their own cluster has too few candidates.
_GLOBAL_CLUSTER_ID = 0

# Number of hash buckets over which tied products within a cluster are spread for ranking.
_TIE_BUCKETS = 256

# Very active senders need many candidate ranks, which are distributed across tasks in pages of this size.
_RANKS_PER_PAGE = 1000


def recommend(
    records: DataFrame, top_n: int = 10, num_iterations: int = 1
) -> DataFrame:
    """Return each sender's `top_n` unseen products, ranked best first; fewer only if fewer exist.

    Within a cluster, products are ranked by their sender count in that cluster, then by their overall sender count.
    """
    interactions = checkpoint(_build_interactions(records))
    sender_clusters = materialize(
        _assign_dominant_cluster(
            interactions.withColumn("taste", _initial_cluster_id()), "sender"
        )
    )
    for _ in range(num_iterations):
        product_clusters = materialize(
            _assign_dominant_cluster(
                lookup_join(interactions, sender_clusters, "sender"), "product_id"
            )
        )
        sender_clusters = materialize(
            _assign_dominant_cluster(
                lookup_join(interactions, product_clusters, "product_id"), "sender"
            )
        )

    memberships = posexplode(array("taste", lit(_GLOBAL_CLUSTER_ID))).alias(
        "choice", "taste"
    )
    rankings = materialize(
        _rank_products_by_cluster(
            lookup_join(interactions, sender_clusters, "sender").select(
                "product_id", "fans", memberships
            )
        )
    )
    # A sender has seen only `pairs` products, so the first `pairs + top_n` ranks contain the best unseen ones.
    candidate_ranks = _explode_ranks(
        sender_clusters.rows.select(
            "sender", (col("pairs") + top_n).alias("depth"), memberships
        )
    )
    unseen_products = (
        lookup_join(candidate_ranks, rankings, ["taste", "rank"])
        .join(
            interactions.select("sender", "product_id"),
            ["sender", "product_id"],
            "anti",
        )
        .groupBy("sender", "product_id")
        .agg(
            *(
                F.min(when(col("choice") == priority, col("rank"))).alias(
                    f"rank_{priority}"
                )
                for priority in (0, 1)
            )
        )
    )
    recommendations = top_n_per_group(
        unseen_products, ["sender"], [asc_nulls_last("rank_0"), "rank_1"], top_n
    )
    return recommendations.select("sender", "place", "product_id")


def _build_interactions(records: DataFrame) -> DataFrame:
    """Return each sender-product pair with its `weight` and the product's sender count (`fans`).

    Weighting is similar to TF-IDF: repeat visits count for more than one long visit, and popular products are
    down-weighted because they say little about a sender's preferences.
    """
    attention = 1 + log1p(greatest(finite_or_null(col("score")), lit(0.0)))
    pairs = checkpoint(
        records.groupBy("sender", "product_id").agg(F.sum(attention).alias("attention"))
    )
    sender_counts = materialize(
        pairs.groupBy("product_id").agg(count("*").alias("fans"))
    )
    idf = log((sender_counts.rows.agg(F.max("fans")).scalar() + 1) / col("fans"))
    # Integer weights keep vote totals independent of summation order.
    weight = ceil(col("attention") * idf * 1000).alias("weight")
    return lookup_join(pairs, sender_counts, "product_id").select(
        "sender", "product_id", "fans", weight
    )


def _initial_cluster_id() -> Column:
    """Assign each product its own initial cluster ID. IDs are odd, so they never equal `_GLOBAL_CLUSTER_ID`."""
    return xxhash64("product_id").bitwiseOR(1)


def _assign_dominant_cluster(interactions: DataFrame, key_col: str) -> DataFrame:
    """Return the cluster with the highest total weight (`taste`) and the interaction count (`pairs`) per key."""
    votes = interactions.groupBy(key_col, "taste").agg(
        F.sum("weight").alias("weight"), count("*").alias("pairs")
    )
    dominant_cluster = F.max(struct("weight", "taste"))["taste"]
    return votes.groupBy(key_col).agg(
        dominant_cluster.alias("taste"), F.sum("pairs").alias("pairs")
    )


def _rank_products_by_cluster(interactions: DataFrame) -> DataFrame:
    """Rank products within each cluster. Ranking is bucketed because one cluster can contain every product."""
    sender_counts = interactions.groupBy("taste", "product_id", "fans").agg(
        count("*").alias("fans_in_taste")
    )
    bucket_key = struct(
        -col("fans_in_taste"), -col("fans"), pmod(xxhash64("product_id"), _TIE_BUCKETS)
    )
    ranked = running_aggregate(
        sender_counts.withColumn("rank", lit(1)),
        ["taste"],
        "rank",
        F.sum,
        bucket_key,
        "product_id",
    )
    return ranked.select("taste", "rank", "product_id")


def _explode_ranks(df: DataFrame) -> DataFrame:
    """Explode each row into one row per `rank` from 1 to its `depth`."""
    pages = df.withColumn(
        "first", explode(sequence(lit(1), "depth", lit(_RANKS_PER_PAGE)))
    )
    ranks = sequence("first", least(col("first") + (_RANKS_PER_PAGE - 1), "depth"))
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        pages.repartition(num_partitions, "sender", "first")
        .withColumn("rank", explode(ranks))
        .drop("first", "depth")
    )
