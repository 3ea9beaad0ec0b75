"""Run every job end to end: stored pages to the mart and the dashboard.

Steps, each writing its result so later steps read stored data:

1. the city list and the listing addresses it asks for;
2. school cards from the stored listing pages, stamped as one run (raw schools);
3. that run's review texts from the stored review pages (raw reviews);
4. the run enriched into the 26-column school stage and its reviews scored,
   both written as CSV files into the stage folders;
5. the stage folders loaded into the stage tables (files with bad records skipped);
6. the dimensions, the reviews fact and the mart published from the stage tables;
7. the dashboard's headline figures and per-city figures stored as tables.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from schoolscope.operators import dashboard, enrich, extract
from schoolscope.plans.warehouse import MART, publish_warehouse
from schoolscope.session import work_path
from schoolscope.sources import city_list, stage_files
from schoolscope.sources.tables import append_table, overwrite_table, read_table


def refresh_all(spark: SparkSession, tables: str, stage_root: str | None = None,
                batch_id: str | None = None, extracted_at: dt.datetime | None = None,
                namespace_suffix: str = "") -> DataFrame:
    """Refresh everything from the stored pages and return the published mart."""
    batch_id = batch_id or str(uuid.uuid4())
    extracted_at = extracted_at or dt.datetime.now(dt.timezone.utc)
    stage_root = stage_root or work_path(spark, "stage", f"refresh-{batch_id[:8]}")
    sfx = namespace_suffix

    urls = city_list.listing_urls(city_list.city_list(read_table(spark, tables, "city_lines")))
    overwrite_table(urls, f"raw.listing_requests{sfx}")

    schools_table = f"raw.raw_schools{sfx}"
    append_table(extract.collect_school_listings(read_table(spark, tables, "listing_pages"),
                                                 batch_id, extracted_at), schools_table,
                 partition_by=["batch_id"])
    raw_schools = spark.table(schools_table).drop("error")

    reviews_table = f"raw.raw_reviews{sfx}"
    append_table(extract.collect_school_reviews(raw_schools, read_table(spark, tables, "review_pages"),
                                                batch_id, batch_id, extracted_at), reviews_table,
                 partition_by=["batch_id"])
    raw_reviews = spark.table(reviews_table)

    run_schools = raw_schools.where(raw_schools.batch_id == batch_id)
    staged_schools = enrich.stage_schools_for_export(run_schools, read_table(spark, tables, "gazetteer"))
    enrich.write_stage_csv(staged_schools, os.path.join(stage_root, "schools"), "schools")
    scored = enrich.score_review_stage(raw_reviews, read_table(spark, tables, "lexicon"), batch_id)
    enrich.write_stage_csv(scored, os.path.join(stage_root, "reviews"), "reviews")

    schools_stage = f"staging.staged_schools{sfx}"
    reviews_stage = f"staging.staged_reviews{sfx}"
    stage_files.backfill_stage(spark, os.path.join(stage_root, "schools"),
                               os.path.join(stage_root, "reviews"),
                               schools_table=schools_stage, reviews_table=reviews_stage,
                               skipped_table=f"staging.skipped_files{sfx}", name_root=stage_root)
    mart = spark.table(publish_warehouse(spark, schools_stage, reviews_stage, sfx)[MART])
    board = dashboard.Dashboard(spark.table(schools_stage))
    overwrite_table(board.kpis(), f"analytics.dashboard_kpis{sfx}")
    overwrite_table(board.city_kpis(), f"analytics.city_kpis{sfx}")
    return mart


def refresh_all_job(spark: SparkSession, tables: str) -> DataFrame:
    return refresh_all(spark, tables, namespace_suffix=f"_{uuid.uuid4().hex[:8]}")
