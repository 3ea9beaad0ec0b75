"""One clean entry per real school, across names, spellings and scraper runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from schoolscope.operators.entities import school_entities, school_key
from schoolscope.session import computed_once
from schoolscope.sources.tables import overwrite_table, read_table

DIRECTORY_TABLE = "analytics.school_directory"
DETAILS = ["school_name", "address", "city", "gs_rating", "review_link"]


def school_directory(schools: DataFrame, reviews: DataFrame) -> DataFrame:
    """Entities of the raw schools with their newest details and all their distinct reviews.

    Details come from one row of the entity's latest run, the greatest in the
    order of ``DETAILS``.  Rows are reduced per key before entities meet them.
    """
    entity = computed_once(school_entities(schools).select("school_key", "entity_id"))
    newest = F.max(F.struct("extracted_at", *DETAILS))
    per_key = schools.groupBy(school_key().alias("school_key")).agg(newest.alias("newest"), F.min("extracted_at").alias("first_seen"))
    entries = (per_key.join(entity, "school_key").groupBy("entity_id")
               .agg(F.max("newest").alias("newest"), F.count("school_key").alias("variants"), F.min("first_seen").alias("first_seen")))
    texts = (reviews.where("review_text IS NOT NULL").select(school_key().alias("school_key"), F.md5("review_text").alias("text")).distinct()
             .join(entity, "school_key").select("entity_id", "text").distinct()
             .groupBy("entity_id").agg(F.count("text").alias("reviews")))
    return (entries.join(texts, "entity_id", "left")
            .select("entity_id", *[F.col(f"newest.{c}").alias(c) for c in DETAILS], "variants", "first_seen",
                    F.col("newest.extracted_at").alias("last_seen"), F.coalesce("reviews", F.lit(0)).alias("reviews")))


def school_directory_job(spark: SparkSession, tables: str) -> DataFrame:
    """Publish the directory as a table and return it."""
    overwrite_table(school_directory(read_table(spark, tables, "raw_schools"), read_table(spark, tables, "raw_reviews")), DIRECTORY_TABLE)
    return spark.table(DIRECTORY_TABLE)
