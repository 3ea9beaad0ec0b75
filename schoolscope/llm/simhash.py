"""Near-duplicate documents by SimHash fingerprints and ball hashing."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from schoolscope.llm.batches import append_columns, as_bytes
from schoolscope.llm.groups import first_members
from schoolscope.session import checkpoint_root, parallelism, ship_package
from schoolscope.sources.tables import read_table

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
#: Most leading bits of a variant that choose its bucket.
BUCKET_BITS = 18
#: Variants that one bucket, and one sorting step within it, may hold.
BUCKET_VARIANTS = 8_000_000

_FINGERPRINT = T.StructType([T.StructField("fingerprint", T.LongType())])


def fingerprint(text: bytes, shingle: int = SHINGLE_WORDS) -> bytes:
    """The 64-bit SimHash of a text as eight big-endian bytes.

    Words are runs of characters other than ASCII white space, with A to Z
    lower-cased.  A bit is set if more than half of all shingle hashes set it.
    A text of fewer words is one shingle; a text without words gives zero.
    """
    words = text.lower().split()
    if not words:
        return bytes(8)
    joined = b" ".join(words)
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(sizes + 1) - 1
    n = max(1, len(words) - shingle + 1)
    starts = (ends - sizes)[:n].tolist()
    ends = ends[min(shingle, len(words)) - 1:].tolist()
    digest = xxhash.xxh64_digest
    counts = np.zeros(64, np.int64)
    for k in range(0, n, 65536):
        hashes = b"".join([digest(joined[i:j], 42)
                           for i, j in zip(starts[k:k + 65536], ends[k:k + 65536])])
        counts += np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1).sum(0, np.int64)
    return np.packbits(2 * counts > n).tobytes()


def with_fingerprints(docs: DataFrame, text_col: str = "text", shingle: int = SHINGLE_WORDS,
                      keep: list[str] | None = None) -> DataFrame:
    """Append ``fingerprint``, the SimHash of the whole text as a signed 64-bit number."""
    def compute(texts: pa.Array):
        found = b"".join([fingerprint(t, shingle) for t in as_bytes(texts)])
        return [pa.array(np.frombuffer(found, ">i8").astype(np.int64))]

    return append_columns(docs, text_col, _FINGERPRINT, compute, keep)


def _masks(bits: int, weight: int) -> np.ndarray:
    """All numbers of ``bits`` bits with exactly ``weight`` of them set."""
    return np.array([sum(1 << b for b in c) for c in combinations(range(bits), weight)], np.uint64)


def _variants_inside(bits: int, radius: int) -> np.ndarray:
    """Variants over the given number of bits, by how much of the radius was spent before."""
    return np.array([sum(comb(bits, w) for w in range(radius - used + 1)) for used in range(radius + 1)])


def plan_buckets(counts: np.ndarray, radius: int, limit: int = BUCKET_VARIANTS) -> list[np.ndarray]:
    """Which buckets are split by another bit, for every number of leading bits.

    ``counts`` has the number of fingerprints for each value of the leading
    ``BUCKET_BITS`` bits.  A bucket also holds variants of fingerprints that
    begin differently, up to the radius.
    """
    plan, reached = [], np.ones(1, bool)
    for bits in range(int(len(counts)).bit_length() - 1):
        own, place = counts.reshape(2**bits, -1).sum(1), np.arange(2**bits)
        load = sum(n * own[place ^ int(m)] for w, n in enumerate(_variants_inside(64 - bits, radius)) for m in _masks(bits, w))
        plan.append(reached & (load > limit))
        reached = np.repeat(plan[-1], 2)
        if not reached.any():
            break
    return plan


def _deal(prints: np.ndarray, plan: list[np.ndarray], radius: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Buckets with variants of each fingerprint: bucket, fingerprint and bits flipped so far.

    One row stands for all of a fingerprint's variants in a bucket.  A bucket
    is numbered by its leading bits behind a 1.
    """
    bucket, used = np.ones(len(prints), np.int64), np.zeros(len(prints), np.int8)
    for bits in range(len(plan) + 1):
        split = plan[bits][bucket - 2**bits] if bits < len(plan) else np.zeros(len(bucket), bool)
        yield bucket[~split], prints[~split], used[~split]
        prints, used, bucket = prints[split], used[split], bucket[split] * 2
        bit = (prints >> np.uint64(63 - bits) & np.uint64(1)).astype(np.int64)
        more = used < radius
        bucket = np.concatenate([bucket + bit, bucket[more] + 1 - bit[more]])
        prints, used = np.concatenate([prints, prints[more]]), np.concatenate([used, used[more] + np.int8(1)])


def _buckets(prints: DataFrame, radius: int, limit: int) -> DataFrame:
    """Copy all fingerprints once, to the buckets of bounded size that hold their variants.

    The driver plans the buckets from one count for each value of the leading bits.
    """
    lead = F.shiftrightunsigned("fingerprint", 64 - BUCKET_BITS).cast("int").alias("lead")
    counts = np.zeros(2**BUCKET_BITS, np.int64)
    for row in prints.groupBy(lead).count().collect():
        counts[row["lead"]] = row["count"]
    plan = plan_buckets(counts, radius, limit)

    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for bucket, own, used in _deal(batch["fingerprint"].to_numpy().view(np.uint64), plan, radius):
                yield pa.RecordBatch.from_pydict({"bucket": bucket.astype(np.int32), "fingerprint": own.view(np.int64), "used": used})

    return prints.select("fingerprint").mapInArrow(deal, "bucket int, fingerprint long, used byte")


def _local_roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest member that each of ``n`` members reaches over the given links."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        for side in (a, b):
            np.minimum.at(new, side, low)
            np.minimum.at(new, root[side], low)
        new = new[new]
        if np.array_equal(new, root):
            return root
        root = new


def _links_in_bucket(prints: np.ndarray, used: np.ndarray, depth: int, distance: int,
                     limit: int = BUCKET_VARIANTS) -> np.ndarray:
    """For each fingerprint of a bucket the smallest it is linked to through equal variants.

    Fingerprints that share a variant are compared with the one nearest to
    that variant, which keeps every chain of links within the distance.  A
    bucket beyond the limit is worked off in halves, by its next bit.
    """
    if depth < 64 and _variants_inside(64 - depth, (distance + 1) // 2)[used].sum() > limit:
        bit, links = prints >> np.uint64(63 - depth) & np.uint64(1), []
        for half in (0, 1):
            spent = used + (bit != half)
            own = np.flatnonzero(spent <= (distance + 1) // 2)
            links.append((own, own[_links_in_bucket(prints[own], spent[own], depth + 1, distance, limit)]))
        return _local_roots(len(prints), *map(np.concatenate, zip(*links)))
    radius, bits = (distance + 1) // 2, 64 - depth
    low = np.uint64((1 << bits) - 1) if bits else np.uint64(0)
    variants, owners, flips = [], [], []
    for spent in range(radius + 1):
        own = np.flatnonzero(used == spent)
        for weight in range(min(radius - spent, bits) + 1):
            masks = _masks(bits, weight)
            variants.append(((prints[own] & low)[:, None] ^ masks).ravel())
            owners.append(np.repeat(own.astype(np.int64), len(masks)))
            flips.append(np.full(len(own) * len(masks), spent + weight, np.int64))
    variants, owners = np.concatenate(variants), np.concatenate(owners)
    order = np.argsort(variants)
    variants = variants[order]
    fresh = np.concatenate([[True], variants[1:] != variants[:-1]])
    shared = ~fresh | ~np.concatenate([fresh[1:], [True]])
    order, fresh = order[shared], fresh[shared]
    if not len(order):
        return np.arange(len(prints))
    owners, flips = owners[order], np.concatenate(flips)[order]
    nearest = np.minimum.reduceat(flips << 40 | owners, np.flatnonzero(fresh)) & ((1 << 40) - 1)
    pairs = np.unique(nearest[np.cumsum(fresh) - 1] << 32 | owners)
    a, b = pairs >> 32, pairs & 0xFFFFFFFF
    near = np.bitwise_count(prints[a] ^ prints[b]) <= distance
    return _local_roots(len(prints), a[near], b[near])


def link_fingerprints(prints: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """Edges ``a``, ``b`` that connect all distinct fingerprints within ``distance`` bits.

    Two fingerprints within the distance have a common variant at half of it
    from both.  Every fingerprint therefore stands for all variants within
    that radius, and fingerprints are compared where their variants are equal.
    The edges give the same groups as all close pairs would, with at most one
    edge per fingerprint and bucket.
    """
    ship_package(prints.sparkSession)

    radius, limit = (distance + 1) // 2, BUCKET_VARIANTS

    def link(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("fingerprint")
        own = rows["fingerprint"].to_numpy()
        depth = int(key[0]).bit_length() - 1
        root = _links_in_bucket(own.view(np.uint64), rows["used"].to_numpy().astype(np.int64), depth, distance, limit)
        linked = np.flatnonzero(root != np.arange(len(own)))
        return pd.DataFrame({"a": own[linked], "b": own[root[linked]]})

    return (_buckets(prints, radius, limit).repartition(parallelism(prints.sparkSession), "bucket")
            .groupBy("bucket").applyInPandas(link, "a long, b long"))


def group_fingerprints(hashed: DataFrame, id_col: str = "doc_id", distance: int = MAX_DISTANCE) -> DataFrame:
    """One row per distinct fingerprint (``node``), with the ``first`` member of its group (see ``first_members``)."""
    prints = hashed.groupBy("fingerprint").agg(F.min(id_col).alias("id")).checkpoint()
    return first_members(prints.withColumnRenamed("fingerprint", "node"), link_fingerprints(prints, distance))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE) -> DataFrame:
    """The near-duplicate group of every document.

    Returns the id, ``fingerprint`` (16 hex digits) and ``component_id``, the
    smallest id that is reachable over fingerprints differing in at most
    ``distance`` bits.  NULL and empty texts have fingerprint zero and are
    linked like any other; repeated rows stay repeated; rows without an id
    get the smallest id of their group, or NULL if it has none.
    """
    checkpoint_root(docs.sparkSession)
    hashed = with_fingerprints(docs, text_col, shingle, [id_col]).checkpoint()
    groups = group_fingerprints(hashed, id_col, distance)
    return (hashed.join(groups, hashed["fingerprint"] == groups["node"])
            .select(hashed[id_col], F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                    F.col("first.id").alias("component_id")))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         shingle: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE) -> DataFrame:
    """Keep one document of every near-duplicate group: the one with the smallest id.

    All columns are kept, whatever their names.  Rows that repeat the kept id
    and fingerprint are copies and go too; a group without any id keeps one row.
    """
    checkpoint_root(docs.sparkSession)
    names = docs.columns
    plain = docs.toDF(*[f"c{k}" for k in range(len(names))])
    own, text = (plain.columns[names.index(c)] for c in (id_col, text_col))
    hashed = with_fingerprints(plain, text, shingle, [own]).checkpoint()
    kept = (group_fingerprints(hashed, own, distance).where(F.col("first.node") == F.col("node"))
            .select(F.col("first.id").alias("kept_id"), F.col("node").alias("kept_print")))
    marked = with_fingerprints(plain, text, shingle)
    same = marked[own].eqNullSafe(kept["kept_id"]) & (marked["fingerprint"] == kept["kept_print"])
    return (marked.join(kept, same, "left_semi").dropDuplicates([own, "fingerprint"])
            .select(*plain.columns).toDF(*names))


def near_duplicates_job(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicates(read_table(spark, tables, "documents", ["doc_id", "text"]))
