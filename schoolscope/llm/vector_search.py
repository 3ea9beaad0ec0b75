"""Exact nearest vectors by inner product, with branch and bound over dimension blocks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from schoolscope.session import checkpoint_root, ship_package
from schoolscope.sources.tables import read_table

TOP = 5
#: Vectors in a candidate block and in a query block.
CANDIDATES = 32768
QUERIES = 512
#: Dimensions that are added up before candidates are bounded again.
DIMENSIONS = 8

_BLOCK = "ids binary, vectors binary, width int, kind string"


def quantize(vector: str | Column) -> Column:
    """Each component x as floor(256 * x)."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * 256))


def _blocks(vectors: DataFrame, rows: int) -> DataFrame:
    """Pack rows of ``id`` and ``vector`` into blocks, component after component.

    A block holds at most ``rows`` vectors; shorter vectors end in zeros.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def block(part: pa.Table) -> pa.RecordBatch:
            column = part.column("vector").combine_chunks()
            sizes = np.diff(column.offsets.to_numpy())
            values = column.flatten().to_numpy(zero_copy_only=False)
            matrix = np.zeros((max(1, sizes.max()), part.num_rows), np.int64)
            owner = np.repeat(np.arange(part.num_rows), sizes)
            matrix[np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes), owner] = values
            ids, kind = part.column("id").to_numpy().astype(np.int64), _narrowest(matrix)
            return pa.RecordBatch.from_arrays(
                [pa.array([ids.tobytes()]), pa.array([matrix.astype(kind).tobytes()]),
                 pa.array([part.num_rows], pa.int32()), pa.array([kind])], ["ids", "vectors", "width", "kind"])

        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            while sum(b.num_rows for b in held) >= rows:
                table = pa.Table.from_batches(held)
                yield block(table.slice(0, rows))
                held = table.slice(rows).to_batches()
        if any(b.num_rows for b in held):
            yield block(pa.Table.from_batches(held))

    return vectors.select("id", "vector").mapInArrow(pack, _BLOCK)


def _narrowest(matrix: np.ndarray) -> str:
    """The smallest kind of integer that holds all values."""
    return next(k for k in ("int16", "int32", "int64")
                if np.iinfo(k).min <= matrix.min() and matrix.max() <= np.iinfo(k).max)


def _unpack(ids: bytes, vectors: bytes, width: int, kind: str) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(ids, np.int64), np.frombuffer(vectors, kind).reshape(-1, width).astype(np.int64)


def _exact(*blocks: np.ndarray) -> type:
    """Floats add and multiply faster; they are exact as long as all sums stay below 2 ** 53."""
    most = [float(np.abs(b).max(initial=0)) for b in blocks]
    return np.float64 if most[0] * most[1] * len(blocks[0]) < 2**53 else np.int64


def search_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
                 top: int = TOP) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The ``top`` best candidates of a block for each query: query id, ids and scores.

    Scores grow by blocks of dimensions, those with the largest query weights
    first.  What the rest can still add or take is bounded by the product of
    the norms of the remaining parts.  Candidates whose upper bound is below
    the ``top``-th lower bound are dropped, and the others moved together.
    """
    depth = max(len(queries), len(vectors))
    queries = np.pad(queries, ((0, depth - len(queries)), (0, 0)))
    vectors = np.pad(vectors, ((0, depth - len(vectors)), (0, 0)))
    kind = _exact(queries, vectors)
    order = np.argsort(-np.square(queries.astype(np.float64)).sum(1))
    queries, vectors = queries[order].astype(kind), vectors[order].astype(kind)
    steps = range(0, depth, DIMENSIONS)

    def rests(matrix: np.ndarray) -> np.ndarray:
        """Norms of what follows each dimension block, rounded up."""
        squares = np.array([np.square(matrix[s:s + DIMENSIONS], dtype=np.float64).sum(0) for s in steps])
        after = np.cumsum(squares[::-1], axis=0)[::-1] - squares
        return np.sqrt(np.maximum(0, after) + 1e-9 * squares.sum(0)) * (1 + 1e-9)

    query_rests, vector_rests = rests(queries), rests(vectors)
    # The first block is the same work for all candidates and queries.
    started = queries[:DIMENSIONS].T @ vectors[:DIMENSIONS]
    for q, query_id in enumerate(query_ids):
        alive, scores = np.flatnonzero(ids != query_id), None
        scores = started[q][alive]
        for k, s in enumerate(steps):
            if k:
                scores = scores + queries[s:s + DIMENSIONS, q] @ vectors[s:s + DIMENSIONS, alive]
            if len(alive) <= top:
                continue
            slack = query_rests[k][q] * vector_rests[k][alive]
            least = np.partition(scores - slack, len(alive) - top)[len(alive) - top]
            keep = scores + slack >= least
            alive, scores = alive[keep], scores[keep]
        best = np.lexsort((ids[alive], -scores))[:top]
        yield int(query_id), ids[alive[best]], scores[best].astype(np.int64)


def top_vectors(vectors: DataFrame, queries: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` vectors with the highest inner product for each query, exactly.

    Both tables have ``id`` and an integer array ``vector``.  A query is
    compared with every vector that does not carry its id; ties go to the
    smaller id; shorter vectors count as ending in zeros.  Rows that repeat a
    query are answered once; repeated vectors count each.  Returns
    ``query_id``, ``rank``, ``vec_id`` and ``score``.

    A task holds one large block of vectors while all blocks of queries, which
    are the smaller table, pass by.  A pair of blocks gives ``top`` rows for
    each query, so only those are shuffled again.
    """
    spark = vectors.sparkSession
    checkpoint_root(spark)
    ship_package(spark)
    held = _blocks(vectors, CANDIDATES).withColumn("block", F.monotonically_increasing_id()).checkpoint()
    # One number for each block of vectors.
    numbers = [(r["block"], i) for i, r in enumerate(held.select("block").collect())]
    tasks = max(1, len(numbers))
    places = spark.createDataFrame(numbers, "block long, place int")
    asked = (_blocks(queries.dropDuplicates(["id"]), QUERIES)
             .withColumns({"place": F.explode(F.sequence(F.lit(0), F.lit(tasks - 1))), "query": F.lit(True)}))
    meeting = (held.join(F.broadcast(places), "block").drop("block").withColumn("query", F.lit(False))
               .unionByName(asked).repartitionById(tasks, "place").sortWithinPartitions("query"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = None
        for r in (row for batch in batches for i in range(batch.num_rows) for row in batch.slice(i, 1).to_pylist()):
            unpacked = _unpack(r["ids"], r["vectors"], r["width"], r["kind"])
            if not r["query"]:
                block = unpacked
            elif block:
                found = list(search_block(*unpacked, *block, top))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat([q for q, _, _ in found], [len(ids) for _, ids, _ in found]), pa.int64()),
                     pa.array(np.concatenate([ids for _, ids, _ in found]), pa.int64()),
                     pa.array(np.concatenate([scores for _, _, scores in found]), pa.int64())],
                    ["query_id", "vec_id", "score"])

    found = meeting.mapInArrow(search, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_search(embeddings: DataFrame, every: int = 50, top: int = TOP) -> DataFrame:
    """The nearest embeddings of every row whose ``vec_id`` is divisible by ``every``.

    Rows without an id, and vectors that are NULL or hold a NULL or non-finite
    component, take no part.
    """
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = (embeddings.where(F.col("vec_id").isNotNull() & sound)
               .select(F.col("vec_id").alias("id"), quantize("embedding").alias("vector")))
    return top_vectors(vectors, vectors.where(F.col("id") % every == 0), top)


def embedding_search_job(spark: SparkSession, tables: str) -> DataFrame:
    """The five nearest embeddings of each fiftieth vector."""
    return embedding_search(read_table(spark, tables, "embeddings", ["vec_id", "embedding"]))
