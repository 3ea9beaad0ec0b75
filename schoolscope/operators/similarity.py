"""Near-duplicate review texts by MinHash with banding.

A text's shingles are its runs of 3 consecutive letter tokens.  Each text
gets ``bands * rows`` MinHash values from one aggregation; texts whose
values agree on every row of some band become candidate pairs, and each
candidate's exact Jaccard similarity decides.  With 16 bands of 7 rows a
pair at similarity 0.8 is a candidate with probability 0.97 and rising above, while
a pair at 0.3 is one with probability under 0.004, so the join never
enumerates all pairs of a large bucket of unrelated texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from schoolscope.functions import letter_tokens
from schoolscope.session import checkpoint_root, spread_by
from schoolscope.sources.tables import read_table

BANDS, ROWS = 16, 7
THRESHOLD = 0.8


def shingle_hashes(tokens: Column, size: int = 3) -> Column:
    """Distinct 64-bit hashes of the runs of ``size`` consecutive tokens.

    ``tokens`` should be a column, not an expression: the lambda reads it
    once per shingle.
    """
    starts = F.when(F.size(tokens) >= size, F.sequence(F.lit(1), F.size(tokens) - (size - 1))) \
        .otherwise(F.array().cast("array<int>"))
    return F.array_distinct(F.transform(starts, lambda i: F.xxhash64(
        *[F.element_at(tokens, i + j) for j in range(size)])))


def text_id(text: Column) -> Column:
    """A 128-bit id of the text (two independent 64-bit hashes)."""
    return F.struct(F.xxhash64(text).alias("h1"), F.xxhash64(text, F.lit(1)).alias("h2"))


def minhash_signatures(shingled: DataFrame, count: int) -> DataFrame:
    """``count`` MinHash values per text id.

    Shingle hashes are exploded and reduced with ``count`` ``min``
    aggregates in one code-generated aggregation; long texts are combined
    partially on the map side.
    """
    exploded = shingled.select("tid", F.explode("sh").alias("h"))
    mins = [F.min(F.xxhash64("h", F.lit(k))).alias(f"m{k}") for k in range(count)]
    return exploded.groupBy("tid").agg(*mins)


def near_duplicate_pairs(texts: DataFrame, threshold: float = THRESHOLD, bands: int = BANDS,
                         rows: int = ROWS) -> DataFrame:
    """Pairs of different texts with shingle Jaccard similarity at least ``threshold``.

    ``texts`` has one column ``text`` of distinct values.
    """
    checkpoint_root(texts.sparkSession)
    tokens = texts.select("text", letter_tokens(F.col("text")).alias("tokens")).checkpoint()
    shingled = (tokens.select(text_id(F.col("text")).alias("tid"), "text",
                              shingle_hashes(F.col("tokens")).alias("sh"))
                .where(F.size("sh") > 0)).checkpoint()
    sig = minhash_signatures(shingled, bands * rows)
    band_keys = F.array(*[
        F.struct(F.lit(b).alias("band"),
                 F.xxhash64(*[F.col(f"m{b * rows + i}") for i in range(rows)]).alias("bucket"))
        for b in range(bands)])
    buckets = sig.select("tid", F.explode(band_keys).alias("b")).select("tid", "b.band", "b.bucket")
    left, right = buckets.alias("l"), buckets.alias("r")
    candidates = (left.join(right, (F.col("l.band") == F.col("r.band"))
                            & (F.col("l.bucket") == F.col("r.bucket"))
                            & (F.col("l.tid") < F.col("r.tid")))
                  .select(F.col("l.tid").alias("ta"), F.col("r.tid").alias("tb")).distinct())
    sa = shingled.select(F.col("tid").alias("ta"), F.col("text").alias("a"), F.col("sh").alias("sa"))
    sb = shingled.select(F.col("tid").alias("tb"), F.col("text").alias("b"), F.col("sh").alias("sb"))
    scored = candidates.join(sa, "ta").join(sb, "tb").select(
        F.least("a", "b").alias("review_a"), F.greatest("a", "b").alias("review_b"),
        (F.size(F.array_intersect("sa", "sb")) / F.size(F.array_union("sa", "sb"))).alias("jaccard"))
    return scored.where(F.col("jaccard") >= threshold)


def near_duplicate_reviews(reviews: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    texts = spread_by(reviews.where(F.col("review").isNotNull()).select(F.col("review").alias("text")),
                      "text").distinct()
    return near_duplicate_pairs(texts, threshold)


def near_duplicate_reviews_job(spark: SparkSession, tables: str) -> DataFrame:
    return near_duplicate_reviews(read_table(spark, tables, "staged_reviews"))
