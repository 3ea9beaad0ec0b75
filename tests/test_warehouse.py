"""Published models are read by another session and follow the stage."""

import os
import uuid

import pytest
from pyspark.sql import functions as F
from schoolscope.plans import warehouse
from schoolscope.sources.tables import read_table
from tests.conftest import tables_dir


def test_views_follow_the_stage_and_the_fact_waits(spark, tmp_path):
    tables = tables_dir("sf0.001")
    for name in ("staged_schools", "staged_reviews"):
        read_table(spark, tables, name).write.parquet(str(tmp_path / f"{name}.parquet"))
    names = warehouse.publish_warehouse(spark, warehouse.stored_table(str(tmp_path), "staged_schools"),
                                        warehouse.stored_table(str(tmp_path), "staged_reviews"), f"_{uuid.uuid4().hex[:6]}")
    reader = spark.newSession()
    before = {n: reader.table(n).count() for n in names.values()}
    new = read_table(spark, tables, "staged_schools").limit(1).withColumn("school_name", F.lit("Newly Listed School"))
    new.write.mode("append").parquet(os.path.join(tmp_path, "staged_schools.parquet"))
    read_table(spark, tables, "staged_reviews").limit(3).write.mode("append").parquet(os.path.join(tmp_path, "staged_reviews.parquet"))
    after = {n: reader.table(n).count() for n in names.values()}
    assert {after[n] - before[n] for m, n in names.items() if m != warehouse.FACT} == {1}
    assert after[names[warehouse.FACT]] == before[names[warehouse.FACT]]
