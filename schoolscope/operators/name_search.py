"""A stored index of school names for the dashboard's search box."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from schoolscope.functions.text import LETTER_RUN
from schoolscope.sources.tables import overwrite_table, read_table

NAMES_TABLE, GRAMS_TABLE = "analytics.school_names", "analytics.school_name_grams"
GRAM = 3


def _grams(text: Column) -> Column:
    """All distinct stretches of three characters; none for shorter texts."""
    starts = F.filter(F.sequence(F.lit(1), F.greatest(F.length(text) - GRAM + 1, F.lit(1))), lambda i: i + GRAM - 1 <= F.length(text))
    return F.array_distinct(F.transform(starts, lambda i: F.substr(text, i, F.lit(GRAM))))


def located_names(schools: DataFrame) -> DataFrame:
    """Each distinct name of located schools with its lower-case form and number of rows."""
    located = schools.where("school_name IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL")
    return (located.groupBy("school_name").agg(F.count(F.lit(1)).alias("school_rows"))
            .withColumn("low", F.lower("school_name")))


def store_index(schools: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Store the names and, for every three characters, the names that hold them; returns both tables."""
    spark = schools.sparkSession
    overwrite_table(located_names(schools), NAMES_TABLE)
    overwrite_table(spark.table(NAMES_TABLE).select(F.explode(_grams(F.col("low"))).alias("gram"), "low").distinct(), GRAMS_TABLE)
    return spark.table(NAMES_TABLE), spark.table(GRAMS_TABLE)


def find_names(names: DataFrame, grams: DataFrame, search: str) -> DataFrame:
    """Names that the dashboard's search finds, read from the index.

    Plain text of three characters or more reads the names under its first
    three characters only.  Other searches and regular expressions are tried
    on every distinct name.
    """
    if len(search) >= GRAM and re.fullmatch(r"[\w ]+", search):
        near = grams.where(F.col("gram") == F.lower(F.lit(search[:GRAM]))).select("low")
        names = names.join(near, "low", "left_semi")
    return names.where(F.col("school_name").rlike("(?iu)" + search)).select("school_name", "school_rows")


def search_all(names: DataFrame, grams: DataFrame, searches: DataFrame) -> DataFrame:
    """The names found by each of many plain lower-case texts (``search``, three characters or more).

    Each search looks only under the rarest three characters it holds.
    """
    counts = grams.groupBy("gram").agg(F.count("low").alias("names"))
    rarest = (searches.select("search", F.explode(_grams(F.col("search"))).alias("gram")).join(counts, "gram")
              .groupBy("search").agg(F.min(F.struct("names", "gram"))["gram"].alias("gram")))
    found = rarest.join(grams, "gram").where(F.contains("low", "search")).select("search", "low")
    return found.join(names, "low").select("search", "school_name", "school_rows")


def school_name_search_job(spark: SparkSession, tables: str) -> DataFrame:
    """Store the index and search it for every word that school names hold."""
    names, grams = store_index(read_table(spark, tables, "staged_schools"))
    words = names.select(F.explode(F.regexp_extract_all("low", F.lit(LETTER_RUN), 0)).alias("search"))
    return search_all(names, grams, words.where(F.length("search") >= GRAM).distinct())
