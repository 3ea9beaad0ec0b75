"""Reviews that lost their school to another spelling of its name or address."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from schoolscope.functions import strip_space
from schoolscope.schemas import STAGED_REVIEW_COLUMNS
from schoolscope.sources.tables import overwrite_table, read_table

REPAIRED_TABLE = "staging.repaired_reviews"
_KEY = ["school_name", "address"]


def repair_reviews(reviews: DataFrame, schools: DataFrame) -> DataFrame:
    """Staged reviews under the school names and addresses that the school stage uses.

    A review whose exact name and address no school has takes those of the
    only school that equals it but for case and outer white space;
    ``relinked`` marks it.  All other rows stay as they are.  Spellings are
    looked up once for each distinct name and address, so the school with the
    most reviews costs no more than any other.
    """
    plain = F.struct(*[strip_space(F.lower(c)).alias(c) for c in _KEY])
    pairs = schools.select(*_KEY).dropna().distinct()
    only = (pairs.groupBy(plain.alias("plain")).agg(F.count(F.lit(1)).alias("n"), F.first(F.struct(*_KEY)).alias("school"))
            .where("n = 1").drop("n"))
    fixes = (reviews.select(*_KEY).dropna().distinct().join(pairs, _KEY, "left_anti").withColumn("plain", plain).join(only, "plain")
             .select(*[F.col(c).alias(f"of_{c}") for c in _KEY], "school"))
    same = (F.col("school_name") == F.col("of_school_name")) & (F.col("address") == F.col("of_address"))
    return (reviews.select(*STAGED_REVIEW_COLUMNS).join(fixes, same, "left")
            .select(*[F.coalesce(F.col("school")[c], c).alias(c) for c in _KEY], *STAGED_REVIEW_COLUMNS[2:],
                    F.col("school").isNotNull().alias("relinked")))


def repair_review_stage_job(spark: SparkSession, tables: str) -> DataFrame:
    """Write the repaired review stage as a table and return it."""
    overwrite_table(repair_reviews(read_table(spark, tables, "staged_reviews"), read_table(spark, tables, "staged_schools")),
                    REPAIRED_TABLE)
    return spark.table(REPAIRED_TABLE)
