"""Packing of tokenized documents into training sequences by length patterns."""

from __future__ import annotations

import uuid
from bisect import bisect_left, bisect_right
from collections import Counter
from math import gcd

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from schoolscope.llm.batches import append_columns, as_text, refuse_clash
from schoolscope.llm.running import running_total
from schoolscope.llm.tokens import encode, vocabulary_path
from schoolscope.operators.ranking import dense_number
from schoolscope.session import checkpoint_root, work_path
from schoolscope.sources.tables import read_table

SEQUENCE_TOKENS = 2048
END_ID = 0
#: Classes of equal width into which lengths fall for the pattern fit.
LENGTH_CLASSES = 32
#: Pieces in a pattern at most.
PATTERN_PIECES = 4
FIT_ROUNDS = 2000
#: Share of the fitted repeat counts that is used; the pieces left over fill gaps better than none.
FIT_SHARE = 0.9
#: Blocks of the training order at most, and the fewest tokens in one.
BLOCKS = 128
LEAST_BLOCK_TOKENS = 2**21

_PIECES = T.StructType([T.StructField("pieces", T.ArrayType(T.StructType([
    T.StructField("piece", T.IntegerType()), T.StructField("start", T.LongType()),
    T.StructField("length", T.LongType()), T.StructField("ids", T.BinaryType())])))])


def cut_lengths(tokens: int, limit: int) -> list[int]:
    """Lengths of a document's pieces: all full but the first, which takes the rest."""
    first = tokens % limit or limit
    return [first, *[limit] * ((tokens - first) // limit)]


def tokenized_pieces(docs: DataFrame, vocabulary: str | None = None, limit: int = SEQUENCE_TOKENS,
                     id_col: str = "doc_id", text_col: str = "text", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per piece: the id, columns to ``keep``, ``piece``, ``start``, ``length`` and ``ids``.

    A document is its token ids and the end id, each an unsigned 32-bit number
    in ``ids``; NULL counts as an empty text.
    """
    path = vocabulary_path(vocabulary)

    def compute(texts: pa.Array):
        out = []
        for text in as_text(texts):
            ids = encode(text, path)
            ids.append(END_ID)
            raw, at, pieces = memoryview(ids).cast("B"), 0, []
            for k, n in enumerate(cut_lengths(len(ids), limit)):
                pieces.append({"piece": k, "start": at, "length": n, "ids": bytes(raw[4 * at:4 * (at + n)])})
                at += n
            out.append(pieces)
        return [out]

    cut = append_columns(docs, text_col, _PIECES, compute, [id_col, *keep])
    return cut.select(id_col, *keep, F.inline("pieces"))


def _patterns(classes: int, pieces: int) -> list[tuple[int, ...]]:
    """All ascending class combinations that fill a sequence; class k is k widths long at most."""
    def extend(start: int, room: int, left: int):
        if start <= room:
            yield (room,)
        if left > 1:
            for k in range(start, room // 2 + 1):
                for rest in extend(k, room - k, left - 1):
                    yield (k, *rest)

    return list(extend(1, classes, pieces))


def fit_patterns(histogram: np.ndarray, classes: int = LENGTH_CLASSES, pieces: int = PATTERN_PIECES) -> list:
    """Patterns of length classes with whole repeat counts that fit the histogram.

    ``histogram[k]`` counts pieces of class k (from 1).  Repeat counts solve
    the non-negative least squares problem by accelerated projected gradient
    steps; ``FIT_SHARE`` of each is then rounded down, and a pattern never asks
    for more pieces than there are.
    """
    patterns = _patterns(classes, pieces)
    uses = np.zeros((classes + 1, len(patterns)))
    for j, pattern in enumerate(patterns):
        np.add.at(uses[:, j], list(pattern), 1)
    step = 1 / np.linalg.norm(uses, 2) ** 2
    x = y = np.zeros(len(patterns))
    speed = 1.0
    for _ in range(FIT_ROUNDS):
        new = np.maximum(0, y - step * (uses.T @ (uses @ y - histogram)))
        faster = (1 + (1 + 4 * speed * speed) ** 0.5) / 2
        y, x, speed = new + (speed - 1) / faster * (new - x), new, faster
    left, found = histogram.astype(np.int64), []
    for j in np.argsort(-x):
        need = Counter(patterns[j])
        count = min(int(FIT_SHARE * x[j]), *[int(left[k]) // n for k, n in need.items()])
        if count > 0:
            found.append((patterns[j], count))
            for k, n in need.items():
                left[k] -= n * count
    return found


def plan_sequences(counts: dict[int, int], limit: int = SEQUENCE_TOKENS) -> list[tuple[int, int, int, int, int]]:
    """Where the pieces of each length go, for all pieces at once.

    Runs of (length, first rank, pieces, first sequence, offset): piece number
    ``first rank + i`` of that length lies in sequence ``first sequence + i``.
    The fitted patterns are filled with the longest pieces left up to each class,
    the last place with the longest that fits; the rest goes, longest first,
    where it leaves the least room.  Whole
    runs of equal sequences are handled as one, so the work and the size of
    the plan depend on the number of different lengths, not of documents.
    """
    width = limit // LENGTH_CLASSES
    histogram = np.zeros(LENGTH_CLASSES + 1)
    for length, n in counts.items():
        if length < limit:
            histogram[-(-length // width)] += n
    left, taken, runs = dict(counts), Counter(), []
    rooms: dict[int, list[tuple[int, int]]] = {}
    sequences = 0

    def put(length: int, n: int, first: int, offset: int) -> None:
        runs.append((length, taken[length], n, first, offset))
        taken[length] += n
        left[length] -= n

    lengths = sorted(left)

    def longest_left(most: int) -> int:
        """The greatest length up to ``most`` of which pieces are left, or 0."""
        i = bisect_right(lengths, most)
        while i and not left[lengths[i - 1]]:
            i -= 1
            del lengths[i]
        return lengths[i - 1] if i else 0

    for pattern, count in fit_patterns(histogram):
        groups = [(sequences, count, 0)]
        sequences += count
        for place, k in enumerate(reversed(pattern), 1):
            after = []
            for first, n, used in groups:
                longest = k * width if place < len(pattern) else limit - used
                while n and (length := longest_left(longest)):
                    m = min(n, left[length])
                    put(length, m, first, used)
                    after.append((first, m, used + length))
                    first, n = first + m, n - m
                if n:
                    after.append((first, n, used))
            groups = after
        for first, n, used in groups:
            if used < limit:
                rooms.setdefault(limit - used, []).append((first, n))
    open_rooms = sorted(rooms)
    for length in sorted(left, reverse=True):
        while left[length]:
            i = bisect_left(open_rooms, length)
            if i == len(open_rooms):
                room, n = limit, -(-left[length] // (limit // length))
                first, sequences = sequences, sequences + n
            else:
                room = open_rooms[i]
                first, n = rooms[room].pop()
                if not rooms[room]:
                    del rooms[room], open_rooms[i]
            m = min(n, left[length])
            put(length, m, first, limit - room)
            for rest, group in ((room - length, (first, m)), (room, (first + m, n - m))):
                if rest and group[1]:
                    if rest not in rooms:
                        rooms[rest] = []
                        open_rooms.insert(bisect_left(open_rooms, rest), rest)
                    rooms[rest].append(group)
    return runs


def training_blocks(pieces: DataFrame, order: list[str]) -> DataFrame:
    """Append ``block``: consecutive parts of the training order with about equally many tokens."""
    tokens = pieces.agg(F.sum("length")).first()[0] or 0
    size = max(LEAST_BLOCK_TOKENS, -(-tokens // BLOCKS))
    placed = running_total(pieces, [], [F.col(c) for c in order], "length", "before")
    return placed.withColumn("block", F.floor(F.col("before") / size)).drop("before")


def pack_pieces(pieces: DataFrame, limit: int = SEQUENCE_TOKENS) -> DataFrame:
    """Append ``sequence_id`` and ``offset`` to pieces with a ``length`` of at most ``limit``.

    Each ``block`` fills sequences of its own, numbered after those of the
    blocks before; sequences filled by one length pattern are spread over their
    block.  Only the number of pieces of each block and length comes
    to the driver.  Pieces are numbered within these and look up their run of
    the plan by that.
    """
    checkpoint_root(pieces.sparkSession)
    counts: dict[int, dict[int, int]] = {}
    for r in pieces.groupBy("block", "length").count().collect():
        counts.setdefault(r["block"], {})[r["length"]] = r["count"]
    rows, at, sequences = [], 0, 0
    for _, own in sorted(counts.items()):
        before = {}
        for length in sorted(own):
            before[length], at = at, at + own[length]
        runs = plan_sequences(own, limit)
        # Numbers in order of block and length: a run covers the numbers from its first entry on.
        size = max(first + n for _, _, n, first, _ in runs)
        step = next(k for k in range(int(0.618 * size) + 1, size + 2) if gcd(k, size) == 1)
        rows += sorted((before[length] + rank, first, offset, sequences, size, step) for length, rank, _, first, offset in runs)
        sequences += size
    lows, firsts, offsets, starts, sizes, steps = np.array(rows, np.int64).reshape(-1, 6).T
    order = [F.col(c) for c in dict.fromkeys(["block", "length", *pieces.columns])]
    numbered = dense_number(pieces, order, "number")
    fields = T.StructType([T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])

    def place(numbers: pa.Array):
        number = numbers.to_numpy() - 1
        run = np.searchsorted(lows, number, side="right") - 1
        # Long steps through the block keep sequences of one pattern apart.
        spread = (firsts[run] + number - lows[run]) * steps[run] % sizes[run]
        return [pa.array(starts[run] + spread), pa.array(offsets[run])]

    return append_columns(numbered, "number", fields, place, pieces.columns)


def pack_documents(docs: DataFrame, vocabulary: str | None = None, limit: int = SEQUENCE_TOKENS,
                   id_col: str = "doc_id", text_col: str = "text", order: tuple[str, ...] = ()) -> DataFrame:
    """Pack all documents into sequences of at most ``limit`` tokens.

    Returns one row per piece with its document, place in it, token ``ids``,
    ``sequence_id`` and ``offset``; the ids of a sequence's pieces, by offset,
    are the sequence.  Only longer documents are cut.  NULL and empty texts
    take one token; repeated rows are packed each.

    ``order`` names columns that set the training order.  Documents are then
    packed within consecutive blocks of it, and sequences follow block by
    block; without it all documents are one block.
    """
    refuse_clash([id_col], ["piece", "start", "length", "ids", "sequence_id", "offset"])
    spark = docs.sparkSession
    docs = docs.select(F.col(id_col), F.col(text_col).alias("__text"), *[F.col(c).alias(f"__order{k}") for k, c in enumerate(order)])
    text_col, order = "__text", tuple(docs.columns[2:])
    path = work_path(spark, f"packing-{uuid.uuid4().hex}")
    (tokenized_pieces(docs, vocabulary, limit, id_col, text_col, order)
     .withColumn("row", F.monotonically_increasing_id()).write.option("compression", "zstd").parquet(path))
    pieces = spark.read.parquet(path)
    # The ids stay aside while places are found; their checksum keeps the order the same in every run.
    narrow = pieces.select("length", id_col, *order, "piece", F.crc32("ids").alias("check"), "row")
    narrow = training_blocks(narrow, [*order, "piece"]) if order else narrow.withColumn("block", F.lit(0))
    places = pack_pieces(narrow, limit).select("row", "sequence_id", "offset")
    return pieces.join(places.hint("shuffle_hash"), "row").drop("row", *order)


def pack_documents_job(spark: SparkSession, tables: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    packed = pack_documents(read_table(spark, tables, "documents", ["doc_id", "text"]))
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "sequence_id", "offset")
