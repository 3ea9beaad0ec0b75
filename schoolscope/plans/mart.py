"""Publish the dimensions, the reviews fact and the school mart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from schoolscope.plans.warehouse import MART, publish_warehouse, stored_table


def build_school_mart_job(spark: SparkSession, tables: str) -> DataFrame:
    """Publish every model over the stage tables and read the mart; rerunning gives the same tables."""
    names = publish_warehouse(spark, stored_table(tables, "staged_schools"), stored_table(tables, "staged_reviews"))
    return spark.table(names[MART])
