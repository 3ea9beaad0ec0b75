"""Phrases that set a school's reviews apart from all others."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from schoolscope.functions import letter_tokens
from schoolscope.operators.sentiment import sentences
from schoolscope.session import checkpoint_root
from schoolscope.sources.tables import read_table

SCHOOL = ["school_name", "address"]


def review_phrases(reviews: DataFrame) -> DataFrame:
    """Every two neighbouring words of a sentence, for each distinct review of a school."""
    texts = reviews.where(F.col("review").isNotNull()).select(*SCHOOL, "review").distinct()
    words = (texts.select(*SCHOOL, F.md5("review").alias("text"), F.explode(sentences(F.col("review"))).alias("sentence"))
             .select(*SCHOOL, "text", letter_tokens("sentence").alias("words")).where(F.size("words") > 1))
    pairs = F.zip_with(F.slice("words", F.lit(1), F.size("words") - 1), F.slice("words", F.lit(2), F.size("words") - 1),
                       lambda a, b: F.concat_ws(" ", a, b))
    return words.select(*SCHOOL, "text", F.explode(pairs).alias("phrase"))


def likelihood_ratio(own: Column, row: Column, column: Column, total: Column) -> Column:
    """Twice the sum of O ln(O / E) over the four cells of a table with these sums; empty cells add nothing."""
    def cell(o: Column, r: Column, c: Column) -> Column:
        return F.when(o > 0, o * F.ln(o * total.cast("double") / (r.cast("double") * c))).otherwise(0.0)
    return 2 * (cell(own, row, column) + cell(row - own, row, total - column) + cell(column - own, total - row, column)
                + cell(total - row - column + own, total - row, total - column))


def telling_phrases(reviews: DataFrame, k: int = 10) -> DataFrame:
    """Each school's ``k`` most telling phrases, ties included.

    A phrase qualifies if the school's reviews use it more than the share of
    its reviews in all would suggest, and at least two of them do.  Counts
    are formed per school and phrase first, so a school with very many
    reviews is no larger than its vocabulary at every later step.
    """
    checkpoint_root(reviews.sparkSession)
    counts = (review_phrases(reviews).groupBy(*SCHOOL, "phrase", "text").agg(F.count(F.lit(1)).alias("n"))
              .groupBy(*SCHOOL, "phrase").agg(F.sum("n").alias("occurrences"), F.count("text").alias("texts")).checkpoint())
    schools = counts.groupBy(*[F.col(c).alias(f"of_{c}") for c in SCHOOL]).agg(F.sum("occurrences").alias("row"))
    phrases = counts.groupBy("phrase").agg(F.sum("occurrences").alias("column"))
    total = counts.agg(F.sum("occurrences").alias("total"))
    same = F.lit(True)
    for c in SCHOOL:
        same = same & F.col(c).eqNullSafe(F.col(f"of_{c}"))
    own, row, column = F.col("occurrences"), F.col("row"), F.col("column")
    scored = (counts.where("texts > 1").join(phrases, "phrase").join(schools, same).crossJoin(F.broadcast(total))
              .where(own.cast("decimal(38,0)") * F.col("total") > row.cast("decimal(38,0)") * column)
              .withColumn("score", F.round(likelihood_ratio(own, row, column, F.col("total")), 6)))
    rank = F.rank().over(Window.partitionBy(*SCHOOL).orderBy(F.desc("score")))
    return scored.withColumn("rank", rank).where(F.col("rank") <= k).select(*SCHOOL, "phrase", "occurrences", "score", "rank")


def telling_phrases_job(spark: SparkSession, tables: str) -> DataFrame:
    """The ten most telling phrases of every school's staged reviews."""
    return telling_phrases(read_table(spark, tables, "staged_reviews", [*SCHOOL, "review"]))
