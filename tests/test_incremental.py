import os
import shutil

from schoolscope.plans import incremental
from schoolscope.sources.tables import bucket_count
from tests.conftest import tables_dir


def test_increment_does_not_move_the_fact(spark):
    folder, table = tables_dir("sf0.01"), "fact.keyed_in_place"
    incremental.rebuild_keyed_fact(spark, folder, table, buckets=6)
    assert bucket_count(spark, table) == 6
    increment = spark.range(9).selectExpr("cast(id AS string) AS review_key")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = increment.join(spark.table(table).select("review_key"), "review_key", "left_anti")
        plan = joined._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" in plan and plan.count("Exchange") == 1, plan
