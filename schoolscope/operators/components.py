"""Connected components of an undirected graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schoolscope.session import checkpoint_root


def connected_components(edges: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """Label every node that has an edge with the smallest node it can reach.

    Returns ``node`` and ``root``.  Loops, repeated edges and edges with a
    NULL end are ignored.  Every round first links each node's larger
    neighbours to its smallest one, then each node and its smaller neighbours
    to the smallest of those, so the distance to the root shrinks by a factor
    and long chains need few rounds.  Rounds go on until the edges no longer
    change; each is checkpointed, so a lost executor costs one round at most.
    """
    checkpoint_root(edges.sparkSession)
    a, b = F.col(left), F.col(right)
    links = (edges.where(a != b).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
             .distinct().checkpoint())
    seen = None
    while seen != (state := _state(links)):
        seen = state
        links = _small_star(_large_star(links)).checkpoint()
    roots = links.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
    return links.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(roots)


def _state(links: DataFrame) -> tuple:
    """A fingerprint of the edge set that does not depend on row order."""
    half = F.hash("u", "v").cast("long")
    return tuple(links.agg(F.count(F.lit(1)), F.sum(half), F.sum(half * half % 1000003)).first())


def _large_star(links: DataFrame) -> DataFrame:
    """Link the larger neighbours of every node to the smallest of its neighbours and itself."""
    both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    smallest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return both.where("v > u").join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    smallest = links.groupBy("u").agg(F.min("v").alias("m"))
    moved = links.join(smallest, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(smallest.select("u", F.col("m").alias("v"))).distinct()
