import datetime as dt

from pyspark.sql import functions as F

from schoolscope.plans.refresh import refresh_all
from tests.conftest import tables_dir


def test_pages_reach_the_mart_and_dashboard(spark, tmp_path):
    mart = refresh_all(spark, tables_dir("sf0.01"), str(tmp_path / "stage"), "run-x",
                       dt.datetime(2026, 10, 1), namespace_suffix="_t")
    rows = mart.count()
    raw = spark.table("raw.raw_schools_t")
    assert raw.where(F.col("batch_id") != "run-x").count() == 0
    staged = spark.table("staging.staged_schools_t")
    assert staged.count() == raw.count()
    assert rows >= staged.where(F.col("school_name").isNotNull() & F.col("address").isNotNull()).count()
    kpis = spark.table("analytics.dashboard_kpis_t").collect()
    assert len(kpis) == 1 and kpis[0].rated_count >= 0
    reviews = spark.table("staging.staged_reviews_t")
    assert reviews.count() == spark.table("raw.raw_reviews_t").count()
    assert mart.where(F.col("polarity").isNotNull()).count() > 0
