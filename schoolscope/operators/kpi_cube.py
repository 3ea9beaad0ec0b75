"""Stored totals from which the dashboard's headline figures follow for any filter."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from schoolscope.functions.labels import ABOVE, AVERAGE, BELOW, DATA_NOT_AVAILABLE
from schoolscope.operators.dashboard import (
    ALL,
    GRADE_CHOICES,
    KPI_COLUMNS,
    SECTOR_CHOICES,
    Filters,
    figures_from_totals,
    located_schools,
)
from schoolscope.schemas import GRADE_FLAGS, SECTOR_FLAGS
from schoolscope.sources.tables import overwrite_table, read_table

TOTALS_TABLE = "analytics.dashboard_totals"
#: Columns that filters test; schools that agree in all of them share one row of totals.
CELL = ["city", "score_category", *GRADE_FLAGS, *SECTOR_FLAGS]
SETTINGS = ["city", "category", "grade", "sector", "include_unrated"]


def school_totals(schools: DataFrame) -> DataFrame:
    """Totals of the located schools for every combination of what filters test; totals can be added up."""
    rated = ~F.col("score_category").eqNullSafe(DATA_NOT_AVAILABLE)
    score, category = F.col("composite_score"), F.col("score_category")
    per_score = located_schools(schools).groupBy(*CELL, "composite_score").agg(F.count(F.lit(1)).alias("n"))
    return per_score.groupBy(*CELL).agg(
        F.sum("n").alias("schools"), F.sum(score * F.col("n")).alias("score_sum"),
        F.coalesce(F.sum(F.when(score.isNotNull(), F.col("n"))), F.lit(0)).alias("scored"),
        F.max("composite_score").alias("top_score"),
        F.coalesce(F.max_by("n", "composite_score"), F.lit(0)).alias("top"),
        F.coalesce(F.sum(F.when(rated, F.col("n"))), F.lit(0)).alias("rated"),
        F.coalesce(F.sum(F.when(category == BELOW, F.col("n"))), F.lit(0)).alias("below"),
        F.coalesce(F.sum(F.when(category == ABOVE, F.col("n"))), F.lit(0)).alias("above"))


def add_totals(totals: DataFrame, groups: list[str]) -> DataFrame:
    """Headline figures over the given totals, per group or as one row overall."""
    sums = [F.sum(c).alias(c) for c in ("schools", "score_sum", "scored", "rated", "below", "above")]
    per_top = totals.groupBy(*groups, "top_score").agg(*sums, F.sum("top").alias("top"))
    best = F.max(F.when(F.col("top_score").isNotNull(), F.struct("top_score", "top")))
    merged = per_top.groupBy(*groups).agg(*sums, best["top"].alias("top"))
    return figures_from_totals(merged.withColumn("mean", F.try_divide("score_sum", "scored")), groups)


def kpis_from_totals(totals: DataFrame, filters: Filters = Filters()) -> DataFrame:
    """``Dashboard.kpis`` for filters without a search text, from stored totals instead of school rows."""
    if filters.search:
        raise ValueError("totals hold no school names; search the school rows instead")
    return add_totals(totals.where(filters.predicate()), []).select(*KPI_COLUMNS)


def kpi_cube(totals: DataFrame) -> DataFrame:
    """The headline figures of every setting with one value per filter that keeps at least one school."""
    city, category = F.col("city"), F.col("score_category")

    def flagged(choices: dict[str, str]) -> F.Column:
        return F.array_compact(F.array(F.lit(ALL), *[F.when(F.col(flag), F.lit(name)) for name, flag in choices.items()]))

    choices = {
        "city": F.array_compact(F.array(F.lit(ALL), F.when(city != ALL, city))),
        "category": F.array_compact(F.array(F.lit(ALL), F.when(category.isin(BELOW, AVERAGE, ABOVE), category))),
        "grade": flagged(GRADE_CHOICES), "sector": flagged(SECTOR_CHOICES),
        "include_unrated": F.array_compact(F.array(F.lit(True), F.when(~category.eqNullSafe(DATA_NOT_AVAILABLE), F.lit(False)))),
    }
    rows = totals.select(*totals.columns[len(CELL):], *[c.alias(f"{name}_choices") for name, c in choices.items()])
    for name in SETTINGS:
        rows = rows.withColumn(name, F.explode(f"{name}_choices")).drop(f"{name}_choices")
    return add_totals(rows, SETTINGS)


def dashboard_kpi_cube_job(spark: SparkSession, tables: str) -> DataFrame:
    """Store the totals as a table and return the figures of every filter setting."""
    overwrite_table(school_totals(read_table(spark, tables, "staged_schools")), TOTALS_TABLE)
    return kpi_cube(spark.table(TOTALS_TABLE))
