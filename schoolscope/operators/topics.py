"""What reviews say about single topics, sentence by sentence."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from schoolscope.functions import letter_tokens
from schoolscope.operators.sentiment import sentence_polarity, sentences, with_entries
from schoolscope.sources.tables import read_table

TOPICS = ("teachers", "staff", "principal", "classrooms", "playground", "library")


def topic_sentiment(reviews: DataFrame, lexicon: DataFrame, topics: tuple[str, ...] = TOPICS) -> DataFrame:
    """Per school and topic: the sentences that mention it, their mean polarity, and praise and criticism.

    Only reviews with a topic word are scored.  A sentence counts once for
    each topic that it mentions; repeated reviews count every time.
    """
    wanted = F.array(*[F.lit(t) for t in topics])
    told = (reviews.select("school_name", "address", "review")
            .where(F.arrays_overlap(letter_tokens("review"), wanted)))
    mentions = (with_entries(told, "review", lexicon)
                .withColumn("sentence", F.explode(sentences(F.col("review"))))
                .withColumn("topics", F.array_intersect(wanted, letter_tokens("sentence")))
                .where(F.size("topics") > 0)
                .withColumn("polarity", sentence_polarity(F.col("sentence"), F.col("__lexicon")))
                .select("school_name", "address", F.explode("topics").alias("topic"), "polarity"))
    sign = F.round("polarity", 9)
    return mentions.groupBy("school_name", "address", "topic").agg(
        F.count(F.lit(1)).alias("mentions"), F.avg("polarity").alias("mean_polarity"),
        F.count_if(sign > 0).alias("praised"), F.count_if(sign < 0).alias("criticised"))


def topic_sentiment_job(spark: SparkSession, tables: str) -> DataFrame:
    """Topic sentiment of all staged reviews."""
    return topic_sentiment(read_table(spark, tables, "staged_reviews"), read_table(spark, tables, "lexicon"))
