"""Documents that share most of their word shingles: an exact Jaccard join."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from schoolscope.llm.batches import append_columns, whole_groups
from schoolscope.llm.groups import first_members
from schoolscope.llm.words import find_words, mix
from schoolscope.operators.components import connected_components
from schoolscope.session import checkpoint_root, parallelism
from schoolscope.sources.tables import read_table

SHINGLE_WORDS = 4
#: Two sets are linked from this similarity on, in per cent.
PERCENT = 85
#: Points of a tree's leaf, and of the part of a large cell that one tree holds.
LEAF_POINTS = 32
TREE_POINTS = 8192
#: Coordinates of a point for each group: with more of them fewer pairs survive in vain.
FINER = 4

_SET = T.StructType([T.StructField("n_shingles", T.LongType()), T.StructField("node", T.LongType())])
_MARKS = T.StructType([*_SET.fields, T.StructField("marks", T.ArrayType(T.LongType()))])
_SHINGLES = T.StructType([*_SET.fields, T.StructField("shingles", T.BinaryType())])


@cache
def _size_classes(percent: int) -> np.ndarray:
    """The smallest set size of each class; the largest is about 100 / percent times as much."""
    sizes = [1]
    while sizes[-1] < 2**40:
        sizes.append(max(sizes[-1] + 1, sizes[-1] * 100 // percent))
    return np.array(sizes)


@cache
def _groups(size_class: int, percent: int) -> tuple[np.ndarray, int]:
    """Where the groups of a size class begin among the shingle hashes, and how many groups may be empty.

    Let the smaller of two linked sets be in this class.  They differ in at
    most ``differ`` shingles, so at least one group more than the number of
    spare ones is equal in both.
    """
    differ = (int(_size_classes(percent)[size_class + 1]) - 1) * (100 - percent) // percent
    spare = differ // 32 + 1 if differ else 0
    count = differ + 1 + spare
    return np.arange(count, dtype=np.uint64) * np.uint64((2**64 - 1) // count), spare


def _classes(size: int, percent: int) -> range:
    """Size classes in which a set of this size may have a partner that is no larger, or be the smaller one."""
    first, last = np.searchsorted(_size_classes(percent), [-(-size * percent // 100), size], side="right") - 1
    return range(int(first), int(last) + 1)


def count_point(shingles: np.ndarray, size_class: int, percent: int = PERCENT) -> np.ndarray:
    """How many shingles of a sorted set fall into each group, with finer groups than those for marks."""
    count = FINER * len(_groups(size_class, percent)[0])
    begins = np.arange(count, dtype=np.uint64) * np.uint64(2**64 // count)
    return np.diff(np.searchsorted(shingles, begins), append=len(shingles))


def group_marks(shingles: np.ndarray, percent: int = PERCENT) -> np.ndarray:
    """Hashes of the contents of a set's groups; two linked sets have one of them in common.

    The lowest byte holds the size class.  Sets that may only be linked with
    equal ones have none.
    """
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(shingles)])
    found = [np.zeros(0, np.uint64)]
    for size_class in _classes(len(shingles), percent):
        begins, spare = _groups(size_class, percent)
        if len(begins) > 1:
            places = np.append(np.searchsorted(shingles, begins), len(shingles))
            content = sums[places[1:]] - sums[places[:-1]]
            marks = mix(content + begins) & np.uint64(2**64 - 256) | np.uint64(size_class)
            full = places[1:] > places[:-1]
            found.append(marks[full] if len(full) - full.sum() <= spare else marks)
    return np.concatenate(found)


def shingle_sets(texts: pa.Array, shingle: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """The distinct shingles of every text as sorted hashes.

    A text with fewer words is one shingle; one without words has none.
    """
    words = find_words(texts, lower=True)
    turned = [words.hashes * np.uint64(2 * k + 3) ^ np.uint64(k) for k in range(shingle)]
    n = max(0, len(words.hashes) - shingle + 1)
    joined = mix(sum((mix(turned[k][k:k + n]) for k in range(shingle)), np.zeros(n, np.uint64)))
    for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        if b - a >= shingle:
            yield np.unique(joined[a:b - shingle + 1])
        else:
            short = sum((mix(turned[k][a + k:a + k + 1]) for k in range(b - a)), np.zeros(min(1, b - a), np.uint64))
            yield mix(short + np.uint64(b - a))


def _node(shingles: np.ndarray) -> int | None:
    """A number that stands for the set; NULL for an empty one."""
    return int(mix(np.cumsum(shingles)[-1:] + np.uint64(len(shingles))).view(np.int64)[0]) if len(shingles) else None


def _with_sets(docs: DataFrame, text_col: str, shingle: int, keep: list[str]) -> DataFrame:
    """Append ``n_shingles`` and ``node``, which stands for the text's set of shingles."""
    def compute(texts: pa.Array) -> Iterable[list]:
        sets = list(shingle_sets(texts, shingle))
        return [len(s) for s in sets], [_node(s) for s in sets]

    return append_columns(docs, text_col, _SET, compute, keep)


def _with_marks(docs: DataFrame, text_col: str, shingle: int, percent: int) -> DataFrame:
    """One row for each set and group mark; a task gives a set that it has seen before no second time."""
    seen: set[int] = set()

    def compute(texts: pa.Array) -> Iterable[list]:
        sets = list(shingle_sets(texts, shingle))
        nodes, marks = [_node(s) for s in sets], []
        for node, found in zip(nodes, sets):
            fresh = node is not None and node not in seen
            seen.add(node)
            marks.append(group_marks(found, percent).view(np.int64) if fresh else None)
        return [len(s) for s in sets], nodes, marks

    return (append_columns(docs, text_col, _MARKS, compute, [])
            .select("node", F.explode("marks").alias("mark")))


def _pack(points: np.ndarray) -> np.ndarray:
    """Order points so that near ones share a leaf: halves are split at the widest coordinate, down to the leaves."""
    parts = [np.arange(len(points))]
    while len(parts[0]) > LEAF_POINTS:
        halves = []
        for part in parts:
            widest = np.ptp(points[part], axis=0).argmax()
            part = part[np.argsort(points[part, widest], kind="stable")]
            halves += [part[:len(part) // 2], part[len(part) // 2:]]
        parts = halves
    return np.concatenate(parts)


def close_points(points: np.ndarray, roots: np.ndarray, percent: int = PERCENT) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of points whose sets may reach the similarity and are not linked yet (their roots differ).

    A set's point counts its shingles in each group, so two sets share at most
    the sum of the smaller counts.  The points are packed into an R-tree; the
    same sum over the largest counts of two boxes rules out all pairs between them.
    """
    order = _pack(points)
    leaves = -(-len(order) // LEAF_POINTS)
    height = max(0, int(leaves - 1).bit_length())
    width = -(-len(order) // 2**height)
    order = np.pad(order, (0, width * 2**height - len(order)), constant_values=-1)
    high = np.where(order[:, None] >= 0, points[order], 0)
    least = np.where(order >= 0, high.sum(1, dtype=np.int64), 2**40)
    low_root = np.where(order >= 0, roots[order], roots.max())
    high_root = np.where(order >= 0, roots[order], roots.min())

    def possible(box: tuple, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        top, size, low, up = box
        shared = np.concatenate([np.minimum(top[a[i:i + 65536]], top[b[i:i + 65536]]).sum(1, dtype=np.int64)
                                 for i in range(0, max(1, len(a)), 65536)])
        return (shared * (100 + percent) >= percent * (size[a] + size[b])) & ((low[a] != up[b]) | (up[a] != low[b]))

    levels = [(high, least, low_root, high_root)]
    for step in [width] + [2] * height:
        top, size, low, up = levels[-1]
        levels.append((top.reshape(-1, step, top.shape[1]).max(1), size.reshape(-1, step).min(1),
                       low.reshape(-1, step).min(1), up.reshape(-1, step).max(1)))
    a = b = np.zeros(1, np.int64)
    for level, step in zip(levels[-2::-1], [2] * height + [width]):
        inner = np.arange(step)
        found = []
        for i in range(0, len(a), 4096):
            c = np.broadcast_to((a[i:i + 4096, None] * step + inner)[:, :, None], (len(a[i:i + 4096]), step, step))
            d = np.broadcast_to((b[i:i + 4096, None] * step + inner)[:, None, :], c.shape)
            pick = c <= d if level is not levels[0] else c < d
            c, d = c[pick], d[pick]
            good = possible(level, c, d)
            found.append((c[good], d[good]))
        a, b = (np.concatenate(x) for x in zip(*found)) if found else (a[:0], b[:0])
    return order[a], order[b]


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a``, ``b`` of nodes whose whole sets reach the similarity."""
    sides = [sets.select(F.col("node").alias(side), F.col("shingles").alias(f"in_{side}")) for side in "ab"]

    def check(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = []
            for left, right in zip(batch["in_a"], batch["in_b"]):
                left, right = (np.frombuffer(x.as_buffer(), np.uint64) for x in (left, right))
                both = np.concatenate([left, right])
                both.sort()
                shared = int((both[1:] == both[:-1]).sum())
                good.append(100 * shared >= percent * (len(both) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(good, pa.bool_()))

    return pairs.join(sides[1], "b").join(sides[0], "a").mapInArrow(check, "a long, b long")


def _possible_pairs(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs from cells whose members are not all linked yet, found by a tree of count points for each cell.

    Cells with the same members count once.  A very large cell is dealt to
    several trees, one for every two of its parts.
    """
    cell = Window.partitionBy("mark")
    parts = F.ceil(F.col("size") / TREE_POINTS).cast("int")
    own = F.pmod("node", parts)
    alike = (members.withColumn("size", F.count("node").over(cell))
             .withColumn("low", F.min("root").over(cell)).withColumn("high", F.max("root").over(cell))
             .withColumn("same", F.bit_xor(F.xxhash64("node")).over(cell))
             .where("low != high")
             .groupBy("same", "size", "node", "root").agg(F.min(F.col("mark").bitwiseAND(255).cast("int")).alias("class")))
    open_cells = (alike.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
                  .select("node", "root", "class",
                          F.xxhash64("same", "size", F.least("own", "other"), F.greatest("own", "other")).alias("cell"))
                  .checkpoint())

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = [count_point(np.frombuffer(s.as_buffer(), np.uint64), k, percent).astype(np.uint16).tobytes()
                      for s, k in zip(batch["shingles"], batch["class"].to_pylist())]
            yield pa.RecordBatch.from_arrays([batch["node"], batch["class"], pa.array(points, pa.binary())],
                                             ["node", "class", "point"])

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in whole_groups(batches, "cell"):
            nodes = group["node"].to_numpy()
            points = np.frombuffer(b"".join(group["point"].to_pylist()), np.uint16).reshape(len(nodes), -1)
            a, b = close_points(points, group["root"].to_numpy(), percent)
            yield pa.RecordBatch.from_pydict({"a": np.minimum(nodes[a], nodes[b]), "b": np.maximum(nodes[a], nodes[b])})

    points = (open_cells.select("node", "class").distinct().join(sets, "node")
              .mapInArrow(count, "node long, class int, point binary"))
    return (open_cells.join(points, ["node", "class"])
            .repartition(parallelism(members.sparkSession), "cell").sortWithinPartitions("cell")
            .mapInArrow(search, "a long, b long").distinct())


def _roots(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """The nodes with ``root``, the smallest node that they reach over the links."""
    found = connected_components(links)
    return nodes.join(found, "node", "left").withColumn("root", F.coalesce("root", "node"))


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      shingle: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """The group of every document under links of at least ``percent`` shared shingles.

    Returns the id, ``n_shingles`` and ``component_id``, the smallest id that
    links reach.  Equal sets are one node, however many documents have them.
    Shingles are dealt into groups by hash, as many as two linked sets can
    differ in and some more, so linked sets share the content of a group and
    meet there.  Each node is first compared with the most central one that it
    meets, which links the bulk of every family of near copies; what is still
    apart in a cell goes through an R-tree of group counts, and surviving
    pairs are compared in full.  No link is lost.

    NULL texts and texts without words have no shingles and stay alone.
    Repeated rows stay repeated.
    Rows without an id get the smallest id of their group, or NULL.
    """
    checkpoint_root(docs.sparkSession)
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    found = _with_sets(docs, "text", shingle, ["id"]).checkpoint()
    cell = Window.partitionBy("mark")
    met = (_with_marks(docs, "text", shingle, percent)
           .withColumn("low", F.min("node").over(cell)).withColumn("high", F.max("node").over(cell))
           .withColumn("size", F.count("node").over(cell))
           .where("low != high").select("mark", "node", "size").distinct().checkpoint())
    central = met.groupBy("node").agg(F.sum("size").alias("meetings"))
    members = (met.join(central, "node")
               .withColumn("hub", F.max(F.struct("meetings", "node")).over(cell)["node"])
               .select("mark", "node", "hub").checkpoint())
    nodes = (members.select("node").distinct()
             .join(found.groupBy("node").agg(F.min("id").alias("id")), "node").checkpoint())
    texts = docs.join(nodes.select("id"), docs["id"].eqNullSafe(nodes["id"]), "left_semi")

    def keep_sets(texts: pa.Array) -> Iterable[list]:
        sets = list(shingle_sets(texts, shingle))
        return [len(s) for s in sets], [_node(s) for s in sets], [s.tobytes() for s in sets]

    sets = (append_columns(texts, "text", _SHINGLES, keep_sets, []).join(nodes.select("node"), "node", "left_semi")
            .dropDuplicates(["node"]).select("node", "shingles").checkpoint())
    near = (members.where("node != hub").groupBy("node", "hub").count()
            .groupBy(F.col("node").alias("a")).agg(F.max_by("hub", F.struct("count", "hub")).alias("b")))
    links = _similar(near, sets, percent).checkpoint()
    rooted = members.join(_roots(nodes.select("node"), links), "node").select("mark", "node", "root")
    links = links.unionByName(_similar(_possible_pairs(rooted, sets, percent), sets, percent))
    nodes = found.where("node IS NOT NULL").groupBy("node").agg(F.min("id").alias("id"))
    groups = first_members(nodes, links).select("node", F.col("first.id").alias("group_id"))
    return (found.join(groups, "node", "left")
            .select("id", "n_shingles", F.when(F.col("node").isNull(), F.col("id")).otherwise(F.col("group_id"))
                    .alias("component_id")))


def similar_documents_job(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents that share at least 85% of their four-word shingles."""
    docs = read_table(spark, tables, "documents", ["doc_id", "text"])
    return similar_documents(docs).withColumnRenamed("id", "doc_id")
