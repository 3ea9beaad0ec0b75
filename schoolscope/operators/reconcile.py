"""Differences between the latest scraper run and the loaded school stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from schoolscope.functions import parse_rating
from schoolscope.operators.history import latest_run
from schoolscope.sources.tables import read_table

#: Rating columns of the stage and of the scraper's rows.
RATINGS = {"gso_rating": "gs_rating", "academic_progress": "academic_progress", "test_scores": "test_scores",
           "equity_scores": "equity_scores", "star_rating": "star_rating"}


def reconcile_school_stage(raw: DataFrame, staged: DataFrame) -> DataFrame:
    """Schools that the latest run and the stage do not hold alike.

    Both sides are stacked and grouped once by school; a school is 'missing'
    from the stage, 'extra' in it, or 'changed' if the distinct values of some
    rating differ.  NULL is a value, also in names and addresses.
    """
    run = raw.join(F.broadcast(latest_run(raw)), "batch_id").select(
        "school_name", "address", F.lit(True).alias("in_run"), *[parse_rating(c).alias(n) for n, c in RATINGS.items()])
    both = run.unionByName(staged.select("school_name", "address", F.lit(False).alias("in_run"), *RATINGS))

    def values(column: str, side):
        return F.sort_array(F.collect_set(F.when(side, F.struct(column))))

    in_run = F.col("in_run")
    schools = both.groupBy("school_name", "address").agg(
        F.count_if(in_run).alias("run_rows"), F.count_if(~in_run).alias("stage_rows"),
        F.array_compact(F.array(*[F.when(values(c, in_run) != values(c, ~in_run), c) for c in RATINGS])).alias("differing"))
    status = (F.when(F.col("stage_rows") == 0, "missing").when(F.col("run_rows") == 0, "extra")
              .when(F.size("differing") > 0, "changed"))
    return (schools.withColumn("status", status).where(F.col("status").isNotNull())
            .select("school_name", "address", "status",
                    F.when(F.col("status") == "changed", F.col("differing"))
                    .otherwise(F.array().cast("array<string>")).alias("differences"),
                    "run_rows", "stage_rows"))


def reconcile_school_stage_job(spark: SparkSession, tables: str) -> DataFrame:
    """Compare the latest run of raw schools with the staged schools."""
    return reconcile_school_stage(read_table(spark, tables, "raw_schools"), read_table(spark, tables, "staged_schools"))
