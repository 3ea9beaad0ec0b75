"""A hidden Markov language model, trained and applied over the whole corpus."""

from __future__ import annotations

import os
import uuid
from collections import Counter
from collections.abc import Iterator
from itertools import repeat
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from schoolscope.llm.batches import append_columns, as_bytes, slices
from schoolscope.session import ship_package, work_path
from schoolscope.sources.tables import read_table

#: The end of a text; white space, so no word equals it.
END = b"\n"
#: Added to every count.
SMOOTHING = 0.1
STATES = 8
#: Words whose probabilities are sent to every task.  Those of all others are joined to the texts.
OWN_WORDS = 2**17
#: Classes of rarer words; until the last training step they share the states of their ending.
ENDINGS = 2**10
#: The first training steps each see another of this many parts of the documents.
PARTS = 8
#: Weight of the corpus-wide distribution in each state's outputs: so many words for each output.
PRIOR_WORDS = 0.05
#: Expected counts are summed in whole parts of this size.
UNIT = 1024
#: Words whose state probabilities are held in memory at a time; a longer text is held alone.
BATCH_WORDS = 300_000
#: Different words counted before a task passes its counts on.
COUNTED_WORDS = 1_000_000


def is_held_out(doc_id: str | Column) -> Column:
    """A tenth of the documents, chosen by the checksum of their id (NULL counts as empty)."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit(""))) % 10 == 0


def words_of(text: bytes) -> list[bytes]:
    """Words between ASCII white space with A to Z lower-cased, then the end."""
    return [*text.lower().split(), END]


def count_words(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """How often each word occurs in all texts: ``word`` and ``count``."""
    ship_package(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(list(found), pa.binary()), pa.array(list(found.values()), pa.int64())], ["word", "count"])

        found: Counter = Counter()
        for batch in batches:
            for text in as_bytes(batch.column(0)):
                found.update(words_of(text))
                if len(found) > COUNTED_WORDS:
                    yield rows()
                    found.clear()
        yield rows()

    return (docs.select(text_col).mapInArrow(count, "word binary, count long")
            .groupBy("word").agg(F.sum("count").alias("count")))


class Vocabulary(NamedTuple):
    """The most frequent words of the training texts: a number for each, and its count."""

    numbers: dict[bytes, int]
    counts: np.ndarray

    def encode(self, text: bytes) -> tuple[np.ndarray, list[bytes]]:
        """A number for each word of a text, and its different rarer words.

        Rarer words are numbered within the text, after all frequent ones.
        """
        words, first = words_of(text), len(self.numbers)
        found = np.fromiter(map(self.numbers.get, words, repeat(-1)), np.int32, len(words))
        rare: dict[bytes, int] = {}
        for i in np.flatnonzero(found < 0).tolist():
            found[i] = first + rare.setdefault(words[i], len(rare))
        return found, list(rare)


class Model(NamedTuple):
    """Start, transition (from, to) and output (symbol, state) probabilities."""

    start: np.ndarray
    moves: np.ndarray
    outputs: np.ndarray


class Counts(NamedTuple):
    """Expected numbers of starts, moves and outputs, and the log10 likelihood of each text."""

    start: np.ndarray
    moves: np.ndarray
    outputs: np.ndarray
    scores: np.ndarray


def _groups(texts: list[np.ndarray]) -> Iterator[np.ndarray]:
    """Texts of similar length, longest first, up to ``BATCH_WORDS`` words together."""
    order = np.argsort([-len(t) for t in texts], kind="stable")
    first, total = 0, 0
    for k, i in enumerate(order):
        if k > first and total + len(texts[i]) > BATCH_WORDS:
            yield order[first:k]
            first, total = k, 0
        total += len(texts[i])
    if len(order):
        yield order[first:]


def run_model(model: Model, texts: list[np.ndarray], learn: bool) -> Counts:
    """Exact likelihoods by the scaled forward recursion; with ``learn`` also expected counts.

    Many texts advance by one word together.  They are sorted by length, so
    those that still go on are always the first.
    """
    states = len(model.start)
    counts = Counts(np.zeros(states), np.zeros((states, states)),
                    np.zeros((len(model.outputs), states) if learn else (0, states)), np.zeros(len(texts)))
    for group in _groups(texts):
        own = [texts[i] for i in group]
        sizes = np.array([len(t) for t in own])
        going = len(own) - np.searchsorted(sizes[::-1], np.arange(1, sizes[0] + 1))
        ends = np.cumsum(going)
        # Word t of text i lies at place ends[t - 1] + i.
        place = np.concatenate([(ends - going)[:n] + i for i, n in enumerate(sizes)])
        symbols = np.empty(len(place), np.int32)
        symbols[place] = np.concatenate(own)
        seen = model.outputs[symbols]
        ahead, scale = np.empty_like(seen) if learn else None, np.empty(len(seen))
        now = np.broadcast_to(model.start, (len(own), states))
        at = 0
        for t, n in enumerate(going.tolist()):
            now = (now[:n] @ model.moves if t else now) * seen[at:at + n]
            total = now.sum(1)
            now = now / total[:, None]
            scale[at:at + n] = total
            if learn:
                ahead[at:at + n] = now
            at += n
        owner = np.empty(len(place), np.int64)
        owner[place] = np.repeat(np.arange(len(own)), sizes)
        counts.scores[group] = np.bincount(owner, np.log10(scale), len(own))
        if not learn:
            continue
        after = np.ones((0, states))
        for t in range(len(going) - 1, -1, -1):
            n = int(going[t])
            at = int(ends[t]) - n
            behind = np.ones((n, states))
            behind[:len(after)] = after
            weighed = seen[at:at + n] * behind / scale[at:at + n, None]
            if t:
                before = int(ends[t - 1]) - int(going[t - 1])
                counts.moves[:] += ahead[before:before + n].T @ weighed
                after = weighed @ model.moves.T
            ahead[at:at + n] *= behind
        counts.start[:] += ahead[:len(own)].sum(0)
        for k in range(states):
            counts.outputs[:, k] += np.bincount(symbols, ahead[:, k], len(model.outputs))
    counts.moves[:] *= model.moves
    return counts


def fitted(start: np.ndarray, moves: np.ndarray, outputs: np.ndarray, overall: np.ndarray) -> Model:
    """The most likely parameters for the expected counts, with some weight on ``overall`` outputs."""
    outputs = outputs + PRIOR_WORDS * len(overall) * overall[:, None]
    start, moves = start + 1, moves + 1
    return Model(start / start.sum(), moves / moves.sum(1, keepdims=True), outputs / outputs.sum(0))


def _packed(symbols: np.ndarray) -> bytes:
    """Numbers as all their lowest bytes, then all second ones and so on.

    Most numbers are small, so the higher bytes are long runs of zeros that
    compress to almost nothing when texts are stored or shuffled.
    """
    return symbols.astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _unpacked(packed: bytes) -> np.ndarray:
    return np.frombuffer(packed, np.uint8).reshape(4, -1).T.copy().view("<i4").ravel()


def _numbered(symbols: pa.Array, rare: np.ndarray, first: int) -> list[np.ndarray]:
    """Texts of a batch as numbers, with its rarer words numbered through; ``rare`` counts those of each text."""
    before = np.cumsum(rare) - rare
    texts = [_unpacked(x) for x in symbols.to_pylist()]
    return [np.where(t < first, t, t + shift) for t, shift in zip(texts, before.astype(np.int32))]


def _ending(word: bytes) -> int:
    return crc32(word[-3:]) % ENDINGS


def expected_counts(encoded: DataFrame, model: Model, frequent: int, each_word: bool) -> DataFrame:
    """Expected starts, moves and outputs under a model, summed over all texts.

    Rows are outputs of the frequent words, then of the endings, moves and
    starts; with ``each_word`` a rarer word has a row of its own (``word``,
    without ``row``) instead of adding to its ending.  ``n`` counts the
    occurrences of such a word.  Sums are in whole ``UNIT`` parts, so they do
    not depend on the order in which Spark adds them.
    """
    spark, states = encoded.sparkSession, len(model.start)
    sent = spark.sparkContext.broadcast(model)
    names = ["row", "word", "n", *[f"s{k}" for k in range(states)]]

    def batch_of(rows: np.ndarray | None, words: list | None, n: np.ndarray, sums: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.nulls(len(n), pa.int64()) if rows is None else pa.array(rows, pa.int64()),
             pa.nulls(len(n), pa.binary()) if words is None else pa.array(words, pa.binary()), pa.array(n, pa.int64()),
             *[pa.array(np.rint(sums[:, k] * UNIT).astype(np.int64)) for k in range(states)]], names)

    def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start, moves, outputs = sent.value
        total = np.zeros((len(outputs) + states + 1, states))
        for batch in (part for whole in batches for part in slices(whole)):
            lists = batch.column(1)
            rare = lists.flatten().to_pylist()
            texts = _numbered(batch.column(0), lists.value_lengths().to_numpy(), frequent)
            endings = frequent + np.fromiter(map(_ending, rare), np.int64, len(rare))
            found = run_model(Model(start, moves, np.concatenate([outputs[:frequent], outputs[endings]])), texts, True)
            total[:frequent] += found.outputs[:frequent]
            total[-states - 1:-1] += found.moves
            total[-1] += found.start
            own = found.outputs[frequent:]
            if each_word and rare:
                # Each occurrence is in some state, so a word's row adds up to its occurrences.
                yield batch_of(None, rare, np.rint(own.sum(1)), own)
            elif rare:
                np.add.at(total, endings, own)
        used = np.flatnonzero(total.any(1))
        yield batch_of(used, None, np.zeros(len(used)), total[used])

    schema = "row long, word binary, " + ", ".join(f"{c} long" for c in names[2:])
    return (encoded.select("symbols", "rare").mapInArrow(expect, schema)
            .groupBy("row", "word").agg(*[F.sum(c).alias(c) for c in names[2:]]))


def _matrix(rows: pa.Table, key: str, size: int, states: int) -> np.ndarray:
    """Summed counts of numbered rows as one array."""
    sums = np.zeros((size, states))
    if rows.num_rows:
        sums[rows.column(key).to_numpy()] = np.column_stack(
            [rows.column(f"s{k}").to_numpy() for k in range(states)]) / UNIT
    return sums


def train(encoded: DataFrame, overall: np.ndarray, frequent: int, folder: str,
          states: int = STATES) -> tuple[Model, np.ndarray, DataFrame]:
    """Baum-Welch over all training documents: one step on each part of them, then one on all.

    States differ at random at first.  The last step also counts every rarer
    word by itself.  Returns the model, each ending's expected counts by state
    and the rarer words: ``word``, ``n`` and ``weights``, its count by state
    relative to the ending's.
    """
    spark, size = encoded.sparkSession, len(overall) + states + 1
    noise = np.random.default_rng(1).gamma(1.0, size=(len(overall), states))
    model = fitted(np.zeros(states), 50.0 * np.eye(states), 1e6 * overall[:, None] * noise, overall)

    def improved(rows: np.ndarray) -> Model:
        return fitted(rows[-1], rows[-states - 1:-1], rows[:-states - 1], overall)

    for part in range(PARTS):
        found = expected_counts(encoded.where(F.col("part") == part), model, frequent, False).toArrow()
        if found.num_rows:
            model = improved(_matrix(found, "row", size, states))
    expected_counts(encoded.where(F.col("part") >= 0), model, frequent, True).write.parquet(
        os.path.join(folder, "learned"))
    learned = spark.read.parquet(os.path.join(folder, "learned"))
    names = [f"s{k}" for k in range(states)]
    rare = learned.where("word IS NOT NULL").withColumn("ending", ending_of("word"))
    by_ending = _matrix(rare.groupBy("ending").agg(*[F.sum(c).alias(c) for c in names]).toArrow(), "ending", ENDINGS, states)
    rows = _matrix(learned.where("word IS NULL").toArrow(), "row", size, states)
    rows[frequent:frequent + ENDINGS] = by_ending
    # A word seen n times keeps n parts of its own states against one part of its ending's.
    usual = (by_ending + 1 / states) / (by_ending.sum(1, keepdims=True) + 1)
    usual_rows = spark.createDataFrame([(e, u.tolist()) for e, u in enumerate(usual)], "ending int, usual array<double>")
    weights = [((F.col(c) / UNIT / F.get("usual", F.lit(k)) + 1) / (F.col("n") + 1) * (F.col("n") + SMOOTHING)).cast("float")
               for k, c in enumerate(names)]
    (rare.join(F.broadcast(usual_rows), "ending").select("word", "n", "ending", F.array(*weights).alias("weights"))
     .write.parquet(os.path.join(folder, "rare")))
    words = spark.read.parquet(os.path.join(folder, "rare"))
    totals = np.full((ENDINGS, states), SMOOTHING)
    sums = [F.sum(F.get("weights", F.lit(k)).cast("double")).alias(c) for k, c in enumerate(names)]
    for r in words.groupBy("ending").agg(*sums).collect():
        totals[r["ending"]] += r[1:]
    return improved(rows), totals, words.drop("ending")


def ending_of(word: str) -> Column:
    """The number of a word's ending, its last three bytes."""
    last = F.when(F.length(word) > 3, F.substring(word, -3, 3)).otherwise(F.col(word))
    return (F.crc32(last) % ENDINGS).cast("int")


_ENCODED = T.StructType([T.StructField("symbols", T.BinaryType()), T.StructField("rare", T.ArrayType(T.BinaryType()))])


def score_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Train on nine tenths of the documents and score all.

    Returns the id, ``held_out``, ``n_tokens`` (with one end each),
    ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score``
    (log10 probability by smoothed word counts) and ``score`` (by the model).
    NULL and empty texts are one end token.  Rows with the same id are scored
    each; without training documents all words count as unknown.

    Every word of the training texts has its own probability in each state.
    Those of the most frequent words are sent to all tasks, those of all
    others joined to the texts, so the vocabulary may grow without bound.
    """
    spark = docs.sparkSession
    part = F.when(is_held_out(id_col), -1).otherwise(F.pmod(F.xxhash64(id_col, text_col), F.lit(PARTS))).cast("int")
    narrow = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), part.alias("part"))
    folder = work_path(spark, f"language-model-{uuid.uuid4().hex}")
    count_words(narrow.where("part >= 0")).write.parquet(os.path.join(folder, "words"))
    counted = spark.read.parquet(os.path.join(folder, "words"))
    top = (counted.orderBy(F.col("count").desc(), "word").limit(OWN_WORDS).toArrow())
    vocabulary = Vocabulary({w: i for i, w in enumerate(top.column("word").to_pylist())}, top.column("count").to_numpy())
    frequent = len(vocabulary.numbers)

    # What is left for each ending, with room for one unknown word.
    masses, tokens, different = np.full(ENDINGS, SMOOTHING), 0, 0
    for r in counted.groupBy(ending_of("word").alias("e")).agg(F.sum("count").alias("n"), F.count("word").alias("words")).collect():
        masses[r["e"]] += r["n"] + SMOOTHING * r["words"]
        tokens, different = tokens + r["n"], different + r["words"]
    np.subtract.at(masses, [_ending(w) for w in vocabulary.numbers], vocabulary.counts + SMOOTHING)
    overall = np.concatenate([vocabulary.counts + SMOOTHING, np.maximum(masses, SMOOTHING)])

    sent = spark.sparkContext.broadcast(vocabulary)

    def encode(texts: pa.Array):
        found = [sent.value.encode(t) for t in as_bytes(texts)]
        return [[_packed(symbols) for symbols, _ in found], [rare for _, rare in found]]

    (append_columns(narrow, "text", _ENCODED, encode, ["id", "part"]).withColumn("text_no", F.monotonically_increasing_id())
     .write.partitionBy("part").parquet(os.path.join(folder, "encoded")))
    encoded = spark.read.schema("id " + narrow.schema["id"].dataType.simpleString()
                                + ", symbols binary, rare array<binary>, text_no long, part int").parquet(
        os.path.join(folder, "encoded"))
    model, totals, words = train(encoded, overall / overall.sum(), frequent, folder)

    unknown = F.array(*[F.lit(SMOOTHING).cast("float")] * len(model.start))
    rare = (encoded.select("text_no", F.posexplode("rare").alias("place", "word")).join(words, "word", "left")
            .groupBy("text_no").agg(F.sort_array(F.collect_list(F.struct(
                "place", ending_of("word").alias("ending"), F.coalesce("n", F.lit(0)).alias("n"),
                F.coalesce("weights", unknown).alias("weights")))).alias("words")))
    trained = spark.sparkContext.broadcast((model, totals, vocabulary.counts))
    whole = tokens + SMOOTHING * (different + 1)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (start, moves, outputs), totals, counts = trained.value
        for batch in (part for found in batches for part in slices(found)):
            lists = batch.column(1)
            found = lists.flatten()
            endings, n = (found.field(c).to_numpy(zero_copy_only=False) for c in ("ending", "n"))
            weights = found.field("weights").flatten().to_numpy().reshape(-1, len(start))
            texts = _numbered(batch.column(0), pc.fill_null(lists.value_lengths(), 0).to_numpy(), frequent)
            own = outputs[frequent + endings] * weights / totals[endings]
            scores = run_model(Model(start, moves, np.concatenate([outputs[:frequent], own])), texts, False).scores
            seen = np.concatenate([counts, n])
            logs = np.log10((seen + SMOOTHING) / whole)
            yield pa.RecordBatch.from_arrays(
                [batch.column(2), batch.column(3), pa.array([len(t) for t in texts], pa.int64()),
                 pa.array([int((seen[t] > 0).sum()) for t in texts], pa.int64()), pa.array([tokens] * len(texts), pa.int64()),
                 pa.array([float(logs[t].sum()) for t in texts]), pa.array(scores)],
                ["id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    schema = T.StructType([
        T.StructField("id", narrow.schema["id"].dataType), T.StructField("held_out", T.BooleanType()),
        *[T.StructField(c, T.LongType()) for c in ("n_tokens", "n_known", "train_tokens")],
        *[T.StructField(c, T.DoubleType()) for c in ("base_score", "score")]])
    return (encoded.join(rare, "text_no", "left").select("symbols", "words", "id", (F.col("part") < 0).alias("held_out"))
            .mapInArrow(score, schema).withColumnRenamed("id", id_col))


def score_documents_job(spark: SparkSession, tables: str) -> DataFrame:
    """Language-model scores of all documents."""
    return score_documents(read_table(spark, tables, "documents", ["doc_id", "text"]))
