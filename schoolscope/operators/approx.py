"""Approximate per-group statistics with bounded error.

Both use mergeable sketches, so each group is summarized on the map side
and a group holding a third of the table never meets one task as raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from schoolscope.sources.tables import read_table

# Rank error of percentile_approx is about 1/ACCURACY of the group size.
ACCURACY = 10000


def rating_quantiles(schools: DataFrame, accuracy: int = ACCURACY) -> DataFrame:
    """Quartiles of composite score per city, each one of the city's values."""
    q = F.percentile_approx("composite_score", [0.25, 0.5, 0.75], accuracy)
    return (schools.where(F.col("city").isNotNull() & F.col("composite_score").isNotNull())
            .groupBy("city").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("city", "n", F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"),
                    F.col("q")[2].alias("q75")))


def rating_quantiles_approx_job(spark: SparkSession, tables: str) -> DataFrame:
    return rating_quantiles(read_table(spark, tables, "staged_schools"))
