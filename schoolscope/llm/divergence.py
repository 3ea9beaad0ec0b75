"""How much the vocabularies of a corpus's sources differ, language by language."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from schoolscope.llm.batches import slices
from schoolscope.llm.words import runs_of, text_bytes
from schoolscope.session import checkpoint_root, parallelism, ship_package
from schoolscope.sources.tables import read_table

#: Documents of a language that must hold a term, added occurrences of each term, and terms reported per source.
LEAST_DOCUMENTS = 30
ADDED = 5
TOP_TERMS = 50
#: Bytes of text whose terms are counted together.
BLOCK_BYTES = 2**24
TERM_COUNTS = "lang string, source string, term string, count long, documents long"

#: Terms are made of ASCII letters and all characters beyond ASCII.
_LETTERS = np.array([b >= 128 or chr(b).isalpha() for b in range(256)])


def _radix_order(keys: list[np.ndarray]) -> np.ndarray:
    """A stable order by the keys, the last one first in rank, by 16 bits at a time."""
    order = np.arange(len(keys[0]))
    for key in keys:
        for shift in range(0, 8 * key.itemsize, 16):
            digit = (key >> key.dtype.type(shift)).astype(np.uint16)
            if len(digit) and digit.min() != digit.max():
                order = order[np.argsort(digit[order], kind="stable")]
    return order


def _runs(order: np.ndarray, keys: list[np.ndarray], texts: np.ndarray) -> tuple[np.ndarray, ...]:
    """First member, length and number of different texts of every run of equal keys."""
    fresh = np.zeros(len(order), bool)
    fresh[:1] = True
    for key in keys:
        fresh[1:] |= key[order[1:]] != key[order[:-1]]
    new_text = fresh.copy()
    new_text[1:] |= texts[order[1:]] != texts[order[:-1]]
    begins = np.flatnonzero(fresh)
    return order[begins], np.diff(begins, append=len(order)), np.add.reduceat(new_text, begins, dtype=np.int64)


def count_terms(texts: pa.Array, groups: np.ndarray) -> tuple[np.ndarray, pa.Array, np.ndarray, np.ndarray]:
    """Occurrences and documents of every group's terms: group, term, occurrences, documents.

    Terms of up to 8 bytes are packed into one 64-bit word, those of up to 16
    into two; both are sorted by radix and equal neighbours are counted.  Longer
    terms are sorted as bytes, each length on its own.
    """
    data, places = text_bytes(texts)
    data = np.append(np.where((data >= 65) & (data <= 90), data + np.uint8(32), data), np.zeros(16, np.uint8))
    starts, ends = runs_of(_LETTERS[data], places)
    sizes, text = ends - starts, np.searchsorted(places, starts, side="right") - 1
    group = groups[text]
    packed = np.ndarray(len(data) - 7, ">u8", data, strides=(1,))
    found = []
    for words in (1, 2):
        own = np.flatnonzero((sizes > 8 * words - 8) & (sizes <= 8 * words))
        keys = [packed[starts[own] + 8 * k].astype(np.uint64) for k in range(words)]
        rest = (8 * (8 * words - sizes[own])).astype(np.uint64)
        keys[-1] = keys[-1] >> rest << rest
        keys = [*keys[::-1], group[own].astype(np.uint32)]
        found.append([own, *_runs(_radix_order(keys), keys, text[own])] if len(own) else [own] * 4)
    long = np.flatnonzero(sizes > 16)
    long = long[np.argsort(sizes[long], kind="stable")]
    for own in np.split(long, np.flatnonzero(np.diff(sizes[long])) + 1) if len(long) else []:
        size = int(sizes[own[0]])
        key = np.array([data[s:s + size].tobytes() for s in starts[own].tolist()], f"S{size}")
        order = np.argsort(key, kind="stable")
        order = order[np.argsort(group[own][order], kind="stable")]
        found.append([own, *_runs(order, [key, group[own]], text[own])])
    first = np.concatenate([own[first] for own, first, _, _ in found])
    counts, holders = (np.concatenate([f[k] for f in found]) for k in (2, 3))
    return group[first], _terms(data, starts[first], sizes[first]), counts, holders


def _terms(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """The strings at the given places."""
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    places = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)
    return pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data[places]))


def count_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Term counts of consecutive rows, a bounded amount of text at a time."""
    def counted(rows: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(rows).combine_chunks()
        names = pa.StructArray.from_arrays([table["lang"].combine_chunks(), table["source"].combine_chunks()], ["lang", "source"])
        lang, source = (names.field(k).dictionary_encode() for k in (0, 1))
        codes = lang.indices.to_numpy().astype(np.int64) * len(source.dictionary) + source.indices.to_numpy()
        known, groups = np.unique(codes, return_inverse=True)
        group, terms, counts, holders = count_terms(table["text"].combine_chunks(), groups)
        return pa.RecordBatch.from_arrays(
            [lang.dictionary.take(pa.array(known[group] // len(source.dictionary))),
             source.dictionary.take(pa.array(known[group] % len(source.dictionary))), terms,
             pa.array(counts), pa.array(holders)], ["lang", "source", "term", "count", "documents"])

    waiting, size = [], 0
    for batch in (part for whole in batches for part in slices(whole)):
        if waiting and size + batch.nbytes > BLOCK_BYTES:
            yield counted(waiting)
            waiting, size = [], 0
        waiting.append(batch)
        size += batch.get_total_buffer_size() if batch.num_rows == 1 else batch.nbytes
    if waiting:
        yield counted(waiting)


def _sum_differences(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For every two sources of a language the summed differences of their shares, over the terms of a batch."""
    for batch in batches:
        langs = batch["lang"].to_numpy(zero_copy_only=False)
        for lang in dict.fromkeys(langs):
            own = batch.filter(pa.array(langs == lang))["shares"]
            shares = own.flatten().to_numpy().reshape(len(own), -1)
            for i in range(shares.shape[1]):
                sums = np.abs(shares - shares[:, i:i + 1]).sum(0)
                yield pa.RecordBatch.from_pydict({"lang": [lang] * len(sums), "i": np.full(len(sums), i, np.int32),
                                                  "j": np.arange(len(sums), dtype=np.int32), "value": sums})


def _share(count: str, total: str) -> str:
    """SQL for a term's smoothed share in billionths, exact for counts of any size."""
    return f"1 + CAST(1000000000 AS DECIMAL(12, 0)) * ({count} + {ADDED}) div ({total} + {ADDED} * terms)"


def source_divergence(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source",
                      least: int = LEAST_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """Compare the term shares of every two sources of a language, and list each source's most overused terms.

    A language keeps the terms that at least ``least`` of its documents hold.
    A term's share of a source is a smoothed count in billionths.  Part
    ``pair`` has a row for every other source with the summed differences of
    all shares; part ``term`` has the ``top`` terms whose share in the source
    is furthest above that in the whole language.  Ranks start at 1 in each
    part; equal values rank by item.

    NULL texts, languages and sources count as empty strings.  Repeated rows
    are documents of their own.  A source without terms still takes part.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    ship_package(spark)
    docs = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(n)
                         for c, n in ((text_col, "text"), (lang_col, "lang"), (source_col, "source"))])
    found = docs.mapInArrow(count_batches, TERM_COUNTS)
    kept = (found.repartition(parallelism(spark), "lang", "term")
            .groupBy("lang", "term", "source").agg(F.sum("count").alias("count"), F.sum("documents").alias("documents"))
            .groupBy("lang", "term").agg(F.sum("documents").alias("documents"), F.sum("count").alias("count"),
                                         F.map_from_entries(F.collect_list(F.struct("source", "count"))).alias("counts"))
            .where(F.col("documents") >= least).drop("documents").checkpoint())
    totals = kept.select("lang", F.explode("counts").alias("source", "count")).groupBy("lang", "source").agg(F.sum("count").alias("total"))
    terms = kept.groupBy("lang").agg(F.count("term").alias("terms"), F.sum("count").alias("lang_total"))
    langs = (docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left")
             .groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("source", F.coalesce("total", F.lit(0)).alias("total")))).alias("groups"))
             .join(terms, "lang", "left").checkpoint())
    parts = parallelism(spark)
    shares = (kept.withColumn("part", F.pmod(F.xxhash64("term"), F.lit(parts)).cast("int"))
              .join(langs.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))), ["lang", "part"])
              .select("lang", "term", "groups", "counts",
                      F.expr(f"transform(groups, g -> {_share('coalesce(counts[g.source], 0)', 'g.total')})").alias("shares"),
                      F.expr(_share("count", "lang_total")).alias("lang_share")))
    sums = (shares.select("lang", "shares").mapInArrow(_sum_differences, "lang string, i int, j int, value long")
            .groupBy("lang", "i", "j").agg(F.sum("value").alias("value")))
    pairs = (langs.select("lang", "groups", F.posexplode("groups").alias("i", "own"))
             .select("lang", "i", F.col("own.source").alias("source"), F.posexplode("groups").alias("j", "other"))
             .where("i != j").join(sums, ["lang", "i", "j"], "left")
             .select("lang", "source", F.lit("pair").alias("part"), F.col("other.source").alias("item"),
                     F.coalesce("value", F.lit(0)).alias("value")))
    over = (shares.select("lang", "term", "counts", "lang_share", F.explode(F.arrays_zip("groups", "shares")).alias("g"))
            .where(F.col("g.shares") > F.col("lang_share")).where("counts[g.groups.source] > 0")
            .select("lang", F.col("g.groups.source").alias("source"), F.lit("term").alias("part"), F.col("term").alias("item"),
                    (F.col("g.shares") - F.col("lang_share")).alias("value")))
    rank = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", rank).unionByName(over.withColumn("rank", rank).where(F.col("rank") <= top))


def source_divergence_job(spark: SparkSession, tables: str) -> DataFrame:
    """Differences between the sources of all documents."""
    return source_divergence(read_table(spark, tables, "documents", ["text", "lang", "source"]))
