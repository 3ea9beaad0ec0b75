"""Running totals over the whole table or within groups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from schoolscope.session import checkpoint_root, parallelism


def running_total(df: DataFrame, groups: list[str], order: list[Column], value: str, name: str) -> DataFrame:
    """Append ``name``: the sum of ``value`` over the rows of the group that come earlier.

    Rows are range-partitioned by group and order, so a group that holds most
    of the table spreads over many tasks.  Totals of every group and partition
    (at most one row for each partition and one for each group) are added up
    first; a row's total is that of its group's earlier partitions plus that
    of earlier rows in its own.  ``order`` should place all rows, else ties
    may change places between runs.
    """
    checkpoint_root(df.sparkSession)
    keys = [F.col(g) for g in groups]
    ranged = (df.repartitionByRange(parallelism(df.sparkSession), *keys, *order)
              .withColumn("__part", F.spark_partition_id()).checkpoint())
    parts = ranged.groupBy(*groups, "__part").agg(F.sum(value).alias("__sum"))
    earlier = Window.partitionBy(*groups).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    before = parts.select(*[F.col(g).alias(f"__{g}") for g in groups], F.col("__part").alias("__of"),
                          F.coalesce(F.sum("__sum").over(earlier), F.lit(0)).alias("__before"))
    own = (Window.partitionBy("__part", *groups).orderBy(*order)
           .rowsBetween(Window.unboundedPreceding, -1))
    same = F.col("__part") == F.col("__of")
    for g in groups:
        same = same & ranged[g].eqNullSafe(before[f"__{g}"])
    return (ranged.withColumn("__own", F.coalesce(F.sum(value).over(own), F.lit(0)))
            .join(before, same)
            .withColumn(name, F.col("__before") + F.col("__own"))
            .drop("__part", "__own", "__of", "__before", *[f"__{g}" for g in groups]))
