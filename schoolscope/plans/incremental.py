"""Append newly delivered scored reviews to the reviews fact.

The fact carries a ``review_key`` (name, address and review as exact text,
polarity rounded to 6 places, NULL equal to NULL).  An increment row is
appended only when no stored row has its key, so re-running the same
increment appends nothing; new ids continue above the stored maximum.

The stored fact is bucketed by its key, so an increment is moved to the fact
and the fact itself, however large, stays where it lies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from schoolscope.functions import review_key, school_id
from schoolscope.operators.models import FACT_ORDER, reviews_fact
from schoolscope.operators.ranking import dense_number
from schoolscope.session import shuffle_partitions
from schoolscope.sources.stage_files import loaded_body_rows
from schoolscope.sources.tables import adopt_table, append_bucketed, overwrite_bucketed, read_table

KEYED_FACT_COLUMNS = ["review_id", "review_key", *FACT_ORDER]


def keyed_fact(reviews: DataFrame) -> DataFrame:
    """The full reviews fact with each row's review key."""
    return reviews_fact(reviews).withColumn("review_key", review_key()).select(*KEYED_FACT_COLUMNS)


def new_fact_rows(fact: DataFrame, increment: DataFrame) -> DataFrame:
    """Increment rows whose key is not stored, numbered above the stored maximum.

    Repeats inside the increment are all kept.  The stored maximum is one
    aggregate value.
    """
    keyed = (increment.withColumn("school_id", school_id()).withColumn("review_key", review_key())
             .select("review_key", *FACT_ORDER))
    fresh = keyed.join(fact.select("review_key"), "review_key", "left_anti")
    top = fact.agg(F.coalesce(F.max("review_id"), F.lit(0)).alias("m")).first()["m"]
    numbered = dense_number(fresh, [F.col("review_key").asc()], "review_id")
    return numbered.withColumn("review_id", F.col("review_id") + F.lit(top)).select(*KEYED_FACT_COLUMNS)


def append_increment(spark: SparkSession, increment: DataFrame, fact_table: str) -> DataFrame:
    """Append the new rows to the stored fact and return exactly those rows."""
    fact = spark.table(fact_table)
    top = fact.agg(F.coalesce(F.max("review_id"), F.lit(0)).alias("m")).first()["m"]
    append_bucketed(new_fact_rows(fact, increment), fact_table, "review_key")
    return spark.table(fact_table).where(F.col("review_id") > top)


def rebuild_keyed_fact(spark: SparkSession, tables: str,
                       fact_table: str = "fact.reviews_fact_keyed", buckets: int | None = None) -> None:
    """Replace the stored fact by the staged reviews, in as many buckets as a shuffle has partitions by default."""
    overwrite_bucketed(keyed_fact(read_table(spark, tables, "staged_reviews")), fact_table, "review_key",
                       buckets or shuffle_partitions(spark))


def incremental_reviews_fact_job(spark: SparkSession, tables: str,
                                 fact_table: str = "fact.reviews_fact_keyed") -> DataFrame:
    """Append the loaded review files of the stage to the stored fact and return the new rows.

    Only a fact that does not exist yet is first filled from the staged reviews.
    """
    adopt_table(spark, fact_table)
    if not spark.catalog.tableExists(fact_table):
        rebuild_keyed_fact(spark, tables, fact_table)
    increment = loaded_body_rows(read_table(spark, tables, "stage_files"), "reviews")
    return append_increment(spark, increment, fact_table)
