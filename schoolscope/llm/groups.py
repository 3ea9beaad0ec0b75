"""Names for groups of linked documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schoolscope.operators.components import connected_components


def first_members(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """The first member of every node's group: ``node`` and ``first``, a structure of unknown, id and node.

    ``nodes`` has each ``node`` once with its smallest ``id``; ``links`` has
    the ends ``a`` and ``b``.  Members without an id come last.  Groups are
    formed over these structures, so the smallest id comes with them and no
    step brings all members of a large group together.
    """
    named = nodes.select("node", F.struct(F.col("id").isNull().alias("unknown"), "id", "node").alias("name")).checkpoint()
    ends = [named.select(F.col("node").alias(side), F.col("name").alias(f"{side}_name")) for side in "ab"]
    edges = links.join(ends[0], "a").join(ends[1], "b").select(F.col("a_name").alias("a"), F.col("b_name").alias("b"))
    roots = connected_components(edges).select(F.col("node.node").alias("of"), F.col("root").alias("root"))
    return (named.join(roots, F.col("node") == F.col("of"), "left")
            .select("node", F.coalesce("root", "name").alias("first")))
