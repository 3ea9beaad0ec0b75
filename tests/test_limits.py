"""Inputs far larger or odder than usual: long chains, fields and pages, bad links, other time zones."""

import datetime as dt
import gc

from schoolscope.functions.html import Element, listing_cards, review_next_url, review_texts
from schoolscope.operators import dashboard
from schoolscope.operators.entities import connected_labels
from schoolscope.operators.extract import stamp_run
from schoolscope.plans.incremental import incremental_reviews_fact_job


def test_long_chain_is_one_component(spark):
    nodes = spark.range(150).selectExpr("format_string('%03d', id) node")
    edges = spark.range(150).selectExpr("format_string('%03d', id) node", "explode(array(id, id + 1)) link")
    edges = edges.selectExpr("node", "cast(link as string) link")
    labels = connected_labels(nodes, edges).collect()
    assert len(labels) == 150 and {r.label for r in labels} == {"000"}


def test_deep_page_and_review_containers():
    review = '<div class="five-star-review"><div class="comment"><span>Fine</span></div></div>'
    page = "<p>" + "<b>" * 5000 + f'<div class="review-list-column">{review}</div>'
    assert review_texts(page) == ["Fine"]
    assert review_texts(f'<section class="review-list-column">{review}</section>') == []


def test_page_tree_is_freed_with_the_page():
    """Without waiting for the garbage collector, so a task's memory does not grow with its pages."""
    gc.collect()
    gc.disable()
    try:
        assert review_next_url("<div><a class='anchor-button' href='/2'><i class='icon-chevron-right'></i></a></div>", "http://site/1") == "http://site/2"
        assert not [x for x in gc.get_objects() if isinstance(x, Element)]
    finally:
        gc.enable()


def test_malformed_link_keeps_the_card():
    card = '<li class="school-card"><a class="name">A</a><a href="http://[x/reviews/">r</a></li>'
    (row,) = listing_cards(card, "http://site/")
    assert row["school_name"] == "A" and row["review_link"] is None
    assert row["error"] == "malformed review_link"


def test_stamp_without_zone_is_utc(spark):
    for moment in (dt.datetime(2025, 1, 2, 3), dt.datetime(2025, 1, 1, 22, tzinfo=dt.timezone(-dt.timedelta(hours=5)))):
        row = stamp_run(spark.range(1), "run", moment).selectExpr("cast(extracted_at as string) at").first()
        assert row["at"] == "2025-01-02 03:00:00"


def test_dashboard_sees_new_files(spark, tmp_path):
    from tests.conftest import tables_dir
    source = spark.read.parquet(f"{tables_dir('sf0.001')}/staged_schools.parquet")
    source.write.parquet(f"{tmp_path}/staged_schools.parquet")
    first = dashboard.dashboard_kpis_job(spark, str(tmp_path)).first().rated_count
    source.write.mode("append").parquet(f"{tmp_path}/staged_schools.parquet")
    assert dashboard.dashboard_kpis_job(spark, str(tmp_path)).first().rated_count == 2 * first


def test_same_increment_again_appends_nothing(spark):
    from tests.conftest import tables_dir
    table = "fact.reviews_fact_again"
    assert incremental_reviews_fact_job(spark, tables_dir("sf0.001"), table).count() > 0
    stored = spark.table(table).count()
    assert incremental_reviews_fact_job(spark, tables_dir("sf0.001"), table).count() == 0
    assert spark.table(table).count() == stored
