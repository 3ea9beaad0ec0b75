"""Even shards of whole groups: a minimax partition of ordered group sizes."""

from __future__ import annotations

import uuid
from bisect import bisect_right
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from schoolscope.llm.batches import refuse_clash
from schoolscope.session import parallelism, work_path
from schoolscope.sources.tables import read_table

SHARDS = 8
#: Bits of the group key that the first size table resolves (at most 65,536 rows).
FIRST_BITS = 16
#: Bits that each refinement of a few ranges adds.
MORE_BITS = 8
#: Ranges refined on either side of a cut.
AROUND = 4


class Span(NamedTuple):
    """The groups whose keys lie from ``first`` to ``last``; one group if they are equal."""

    first: int
    last: int
    size: int
    bits: int


def group_key(col: str | Column) -> Column:
    """A 64-bit key that equal values share; NULL counts as the empty text."""
    return F.xxhash64(F.coalesce(col, F.lit("")))


def document_size(col: str | Column) -> Column:
    """UTF-8 bytes of a text plus one; NULL counts as the empty text."""
    return (F.octet_length(F.coalesce(col, F.lit(""))) + 1).cast("long")


def _spans(groups: DataFrame, bits: int, within: list[Span] | None = None) -> list[Span]:
    """Sizes of the key ranges that share ``bits`` leading bits, in key order."""
    if within:
        parents = [s.first >> 64 - s.bits for s in within]
        groups = groups.where(F.shiftright("key", 64 - within[0].bits).isin(parents))
    found = (groups.groupBy(F.shiftright("key", 64 - bits).alias("range"))
             .agg(F.min("key").alias("first"), F.max("key").alias("last"), F.sum("size").alias("size")))
    return sorted(Span(r["first"], r["last"], r["size"], bits) for r in found.collect())


def _cuts(spans: list[Span], ends: list[int], shards: int, capacity: int) -> list[tuple[int, int]] | None:
    """Fill shards one after another up to ``capacity``; None if some groups are left over.

    Each cut is a position and the span it falls in.  A span of several groups
    may be cut anywhere, a single group only before its start.
    """
    cuts, at = [], 0
    for _ in range(shards):
        if at + capacity >= ends[-1]:
            return cuts
        reach = at + capacity
        i = bisect_right(ends, reach)
        start = ends[i] - spans[i].size
        at, before = (start if spans[i].first == spans[i].last else reach), at
        if at <= before:
            return None
        cuts.append((at, i))
    return None


def _smallest_capacity(spans: list[Span], shards: int) -> list[tuple[int, int]]:
    """The cuts at the smallest capacity for which filling greedily needs no further shard."""
    ends = list(accumulate(s.size for s in spans))
    low, high = -(-ends[-1] // shards), ends[-1]
    while low < high:
        middle = (low + high) // 2
        if _cuts(spans, ends, shards, middle) is None:
            low = middle + 1
        else:
            high = middle
    return _cuts(spans, ends, shards, low)


def shard_starts(groups: DataFrame, shards: int) -> list[int]:
    """The first group key of every shard but the first, for the smallest possible largest shard.

    ``groups`` has ``key`` and ``size`` (repeats add up); groups keep the
    order of their keys and stay whole.  Sizes come to the driver for at most
    2 ** FIRST_BITS key ranges.  While an optimal cut lies inside a range of
    several groups, the ranges around the cuts are refined and the search is
    repeated, so the result is exact for any number of groups.
    """
    spans = _spans(groups, FIRST_BITS)
    if not spans:
        return []
    while True:
        cuts = _smallest_capacity(spans, shards)
        ends = list(accumulate(s.size for s in spans))
        inside = [i for at, i in cuts if at != ends[i] - spans[i].size]
        if not inside:
            return [spans[i].first for _, i in cuts]
        near = {j for i in inside for j in range(max(0, i - AROUND), min(len(spans), i + AROUND + 1))
                if spans[j].first != spans[j].last}
        finer = []
        for bits in {spans[j].bits for j in near}:
            finer += _spans(groups, min(64, bits + MORE_BITS), [spans[j] for j in near if spans[j].bits == bits])
        spans = sorted([s for j, s in enumerate(spans) if j not in near] + finer)


def shard_documents(docs: DataFrame, shards: int = SHARDS, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Deal documents into ``shards`` shards of nearly equal bytes; equal texts stay together.

    A document's size is its UTF-8 bytes plus one (NULL: one).  Returns all
    columns with ``shard`` and ``slot``, the row's place in its shard from 0;
    rows are stored in that order.  NULL and empty texts form one group.  The
    largest shard is as small as whole groups in key order allow; with fewer
    groups than shards some shards stay empty.
    """
    refuse_clash(docs.columns, ["shard", "slot"])
    spark = docs.sparkSession
    path = work_path(spark, f"shards-{uuid.uuid4().hex}")
    groups = docs.select(group_key(text_col).alias("key"), document_size(text_col).alias("size")).checkpoint()
    starts = shard_starts(groups, shards)
    shard = sum((F.when(F.col("__key") >= s, 1).otherwise(0) for s in starts), F.lit(0))
    order = [F.col("__key"), F.col(id_col), F.col("__tie")]
    (docs.withColumns({"__key": group_key(text_col), "__tie": F.monotonically_increasing_id()})
     .repartitionByRange(parallelism(spark), *order).sortWithinPartitions(*order)
     .withColumns({"shard": shard, "__part": F.spark_partition_id(), "__at": F.monotonically_increasing_id()})
     .drop("__key", "__tie").write.option("compression", "zstd").parquet(path))
    stored = spark.read.parquet(path)
    # A shard's rows follow one another, so its slots go on from part to part.
    parts = stored.groupBy("shard", "__part").agg(F.min("__at").alias("__first"), F.count("*").alias("__rows"))
    earlier = Window.partitionBy("shard").orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("__before", F.coalesce(F.sum("__rows").over(earlier), F.lit(0)))
    return (stored.join(F.broadcast(parts), ["shard", "__part"])
            .select(*docs.columns, "shard", (F.col("__before") + F.col("__at") - F.col("__first")).alias("slot")))


def shard_documents_job(spark: SparkSession, tables: str) -> DataFrame:
    """All documents in eight shards of nearly equal bytes."""
    return shard_documents(read_table(spark, tables, "documents")).select(
        "doc_id", document_size("text").alias("size"), F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
