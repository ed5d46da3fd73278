"""Identity resolution: links visitors across id and name changes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    lit,
    substr,
)

from streamguard.cluster import checkpoint
from streamguard.operators.graph import connected_components, nearest_source
from streamguard.operators.joins import lookup_join, materialize
from streamguard.operators.screening import get_denylisted_names
from streamguard.settings import VISITOR_KEYS


def build_identity_clusters(accesses: DataFrame) -> DataFrame:
    """Cluster visitors by shared ids and names; return each with its cluster's lowest id, id count and name count."""
    visitors = checkpoint(accesses.select(*VISITOR_KEYS).distinct())
    # Link every id of a shared name to that name's lowest id. Names with a single id never enter the graph.
    name_stats = visitors.groupBy("name").agg(
        F.min("user_id").alias("anchor"), count("*").alias("ids")
    )
    shared_names = materialize(name_stats.filter(col("ids") > 1).drop("ids"))
    with_anchor = lookup_join(visitors, shared_names, "name", "left").withColumn(
        "anchor", coalesce("anchor", "user_id")
    )

    components = connected_components(
        with_anchor.selectExpr("user_id AS a", "anchor AS b")
    )
    components_by_id = components.reshaped(
        components.rows.withColumnRenamed("node", "user_id")
    )
    members = lookup_join(with_anchor, components_by_id, "user_id", "left").withColumn(
        "component", coalesce("component", "user_id")
    )
    members = checkpoint(members)
    clusters = members.groupBy("component").agg(
        F.min("user_id").alias("cluster_id"),
        count_distinct("user_id").alias("cluster_ids"),
        count_if(col("user_id") == col("anchor")).alias("cluster_names"),
    )
    return lookup_join(
        members.select("component", *VISITOR_KEYS), materialize(clusters), "component"
    ).drop("component")


def find_unlisted_aliases(accesses: DataFrame, entries: DataFrame) -> DataFrame:
    """Find unlisted names linked to a denylisted name by shared ids, with the nearest one and the `hops` to it."""
    visitors = checkpoint(accesses.select(*VISITOR_KEYS).distinct())
    shared_ids = (
        visitors.groupBy("user_id").count().filter(col("count") > 1).select("user_id")
    )
    links = lookup_join(visitors, materialize(shared_ids), "user_id", "semi")

    # Use a bipartite graph of ids and names, so an id with many names needs one edge per name, not one per pair.
    name_node = concat(lit("n"), "name")
    id_node = concat(lit("i"), col("user_id").cast("string"))
    edges = links.select(name_node.alias("a"), id_node.alias("b"))
    reachable_nodes = nearest_source(
        edges, get_denylisted_names(entries).select(name_node.alias("node"))
    )
    return reachable_nodes.filter(col("node").startswith("n")).select(
        substr("node", lit(2)).alias("name"),
        (col("distance") / 2).cast("int").alias("hops"),
        substr("source", lit(2)).alias("listed_name"),
    )
