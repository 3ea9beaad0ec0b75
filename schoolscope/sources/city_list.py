"""The city list file: one city per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from schoolscope.functions import city_slug, strip_space
from schoolscope.sources.tables import read_table

# The listing site's grade keys and the levels they stand for.
GRADES = [("e", "Elementary"), ("m", "Middle"), ("h", "High")]
DEFAULT_BASE_URL = "https://schools.example.test"


def read_city_file(spark: SparkSession, path: str) -> DataFrame:
    """A text file as (line_no, line), numbered from 1 in file order."""
    lines = spark.read.text(path).withColumn("__i", F.monotonically_increasing_id())
    from schoolscope.operators.ranking import dense_number
    return dense_number(lines, [F.col("__i").asc()], "line_no").select(
        F.col("line_no").cast("int").alias("line_no"), F.col("value").alias("line"))


def city_list(lines: DataFrame) -> DataFrame:
    """Each line stripped of outer white space; blank lines dropped, repeats kept."""
    return (lines.select("line_no", strip_space("line").alias("city"))
            .where(F.col("city") != ""))


def listing_urls(cities: DataFrame, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """One listing address per city line and grade key.

    The three grade keys form a fixed three-element array that each city row
    explodes, so no join is needed.
    """
    grades = F.array(*[F.struct(F.lit(k).alias("grade_key"), F.lit(n).alias("grade_name"))
                       for k, n in GRADES])
    return (cities.select("line_no", "city", F.explode(grades).alias("g"))
            .select("line_no", "city", "g.grade_key", "g.grade_name",
                    F.concat(F.lit(base_url.rstrip("/") + "/california/"), city_slug("city"),
                             F.lit("/schools/?gradeLevels="), F.col("g.grade_key")).alias("url")))


def city_list_job(spark: SparkSession, tables: str) -> DataFrame:
    return city_list(read_table(spark, tables, "city_lines"))


def listing_urls_job(spark: SparkSession, tables: str, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    return listing_urls(city_list(read_table(spark, tables, "city_lines")), base_url)


CITY_LIST_SQL = r"""
SELECT line_no, regexp_replace(line, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS city FROM city_lines
WHERE regexp_replace(line, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') <> ''
"""

LISTING_URLS_SQL = f"""
SELECT line_no, city, g.k AS grade_key, g.n AS grade_name,
       'https://schools.example.test/california/' || replace(lower(city), ' ', '-')
       || '/schools/?gradeLevels=' || g.k AS url
FROM ({CITY_LIST_SQL}) c,
     (VALUES ('e', 'Elementary'), ('m', 'Middle'), ('h', 'High')) g(k, n)
"""
