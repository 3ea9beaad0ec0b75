"""School entities: raw name and address variants that share a school page.

Keys and links form a bipartite graph (a key is linked to every school link
its rows carry), so a link shared by a million keys adds a million edges,
never a million squared pairs.  Its connected components are the schools.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from schoolscope.functions import strip_space
from schoolscope.operators.components import connected_components
from schoolscope.sources.tables import read_table


def school_key() -> Column:
    """lower(strip(name)) | lower(strip(address)); a NULL address leaves the part empty."""
    return F.concat(F.lower(strip_space("school_name")), F.lit("|"),
                    F.coalesce(F.lower(strip_space("address")), F.lit("")))


def connected_labels(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Smallest node of each node's component in a node-link graph.

    ``nodes`` has ``node``; ``edges`` has ``node`` and ``link``.  Links get a
    prefix that sorts after that of nodes, so a component's smallest member is
    a node.
    """
    roots = connected_components(edges.select(F.concat(F.lit("0"), "node").alias("a"),
                                              F.concat(F.lit("1"), "link").alias("b")))
    found = (roots.where(F.startswith("node", F.lit("0")))
             .select(F.substr("node", F.lit(2)).alias("node"), F.substr("root", F.lit(2)).alias("label")))
    return nodes.join(found, "node", "left").select("node", F.coalesce("label", "node").alias("label"))


def school_entities(raw: DataFrame) -> DataFrame:
    """One row per school key with its entity, the entity's size and its distinct links."""
    keyed = raw.select(school_key().alias("node"), "school_link")
    nodes = keyed.select("node").distinct()
    edges = (keyed.where(F.col("school_link").isNotNull())
             .select("node", F.col("school_link").alias("link")).distinct())
    labels = connected_labels(nodes, edges)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("entity_size"))
    links = (edges.join(labels, "node").groupBy("label")
             .agg(F.count_distinct("link").alias("links")))
    return (labels.join(sizes, "label").join(links, "label", "left")
            .select(F.col("node").alias("school_key"), F.col("label").alias("entity_id"),
                    "entity_size", F.coalesce("links", F.lit(0)).alias("links")))


def school_entities_job(spark: SparkSession, tables: str) -> DataFrame:
    return school_entities(read_table(spark, tables, "raw_schools"))
