"""Numbering and ranking that never funnels a whole table into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from schoolscope.session import checkpoint_root, shuffle_partitions

_PID, _POS, _TIE, _N, _OFF = "__pid", "__pos", "__tie", "__n", "__offset"


def _partition_offsets(ranged: DataFrame) -> DataFrame:
    """Rows before each range partition.  One row per partition, so the
    result is bounded by the partition count and safe to broadcast."""
    counts = ranged.groupBy(_PID).agg(F.count(F.lit(1)).alias(_N))
    before = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    return counts.select(_PID, F.coalesce(F.sum(_N).over(before), F.lit(0)).alias(_OFF))


def dense_number(df: DataFrame, order: list[Column], id_col: str,
                 partitions: int | None = None) -> DataFrame:
    """Number rows 1..N without gaps in the given order.

    Rows are range-partitioned on the order (plus a stable tiebreak, so even
    a third of identical rows spreads over many tasks), sorted within each
    partition, and numbered locally; a broadcast table of per-partition
    counts turns local positions into global ones.  The partitioned rows are
    checkpointed once, so the counts and the numbering read the same stored
    positions instead of sorting twice.
    """
    n = partitions or shuffle_partitions(df.sparkSession)
    checkpoint_root(df.sparkSession)
    keyed = df.withColumn(_TIE, F.monotonically_increasing_id())
    sort = list(order) + [F.col(_TIE).asc()]
    ranged = (keyed.repartitionByRange(n, *sort).sortWithinPartitions(*sort)
              .withColumn(_PID, F.spark_partition_id())
              .withColumn(_POS, F.monotonically_increasing_id())).checkpoint()
    offsets = _partition_offsets(ranged)
    local = F.col(_POS) - F.shiftleft(F.col(_PID).cast("long"), 33)
    return (ranged.join(F.broadcast(offsets), _PID)
            .withColumn(id_col, (F.col(_OFF) + local + 1).cast("long"))
            .drop(_TIE, _PID, _POS, _OFF))


def global_rank(df: DataFrame, value: str, rank_col: str = "rank", descending: bool = True,
                partitions: int | None = None) -> DataFrame:
    """SQL ``rank()`` over the whole table: 1 + rows with a strictly better value.

    Only the distinct values and their row counts are ordered, so a value that
    many rows share costs one task a single row.  ``value`` must not be NULL.
    """
    n = partitions or shuffle_partitions(df.sparkSession)
    checkpoint_root(df.sparkSession)
    key = F.col("__v").desc() if descending else F.col("__v").asc()
    values = (df.groupBy(F.col(value).alias("__v")).agg(F.count(F.lit(1)).alias(_N))
              .repartitionByRange(n, key).withColumn(_PID, F.spark_partition_id()).checkpoint())
    before = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (values.groupBy(_PID).agg(F.sum(_N).alias("__rows"))
               .select(_PID, F.coalesce(F.sum("__rows").over(before), F.lit(0)).alias(_OFF)))
    better = Window.partitionBy(_PID).orderBy(key).rowsBetween(Window.unboundedPreceding, -1)
    ranks = (values.withColumn("__better", F.coalesce(F.sum(_N).over(better), F.lit(0)))
             .join(F.broadcast(offsets), _PID)
             .select("__v", (F.col(_OFF) + F.col("__better") + 1).cast("int").alias(rank_col)))
    return df.join(ranks, F.col(value) == F.col("__v")).drop("__v")


def rank_within(df: DataFrame, groups: list[str], value: str, rank_col: str = "rank",
                descending: bool = True, weight: str | None = None) -> DataFrame:
    """Rank rows within each group: 1 + rows of the group with a strictly better value.

    The window runs over the distinct (group, value) pairs with their row
    counts, not over the rows, so a group holding a third of the table only
    costs one task as many rows as it has distinct values.  ``weight`` names
    a column that already holds each row's multiplicity.
    """
    cnt = F.sum(weight) if weight else F.count(F.lit(1))
    values = df.groupBy(*groups, value).agg(cnt.alias(_N))
    order = F.col(value).desc() if descending else F.col(value).asc()
    better = Window.partitionBy(*groups).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    ranks = values.select(*[F.col(g).alias(f"__g{i}") for i, g in enumerate(groups)],
                          F.col(value).alias("__v"),
                          (F.coalesce(F.sum(_N).over(better), F.lit(0)) + 1).cast("int").alias(rank_col))
    # NULL is a group of its own, so the keys are matched null-safely.
    cond = F.col(value) == F.col("__v")
    for i, g in enumerate(groups):
        cond = cond & df[g].eqNullSafe(F.col(f"__g{i}"))
    return df.join(ranks, cond).drop("__v", *[f"__g{i}" for i in range(len(groups))])
