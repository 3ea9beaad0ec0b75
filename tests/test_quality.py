from schoolscope.operators import quality as q
from schoolscope.sources import city_list as c
from tests.conftest import assert_same_rows, duck, tables_dir

CASES = [
    (q.staged_school_checks_job, q.STAGED_SCHOOL_CHECKS_SQL),
    (q.staged_review_checks_job, q.STAGED_REVIEW_CHECKS_SQL),
    (q.geocode_coverage_job, q.GEOCODE_COVERAGE_SQL),
    (c.city_list_job, c.CITY_LIST_SQL),
    (c.listing_urls_job, c.LISTING_URLS_SQL),
]


def test_quality_jobs_match_sql(spark):
    for folder in ("sf0.01", "odd"):
        for job, sql in CASES:
            assert_same_rows(job(spark, tables_dir(folder)), duck(sql, tables_dir(folder)))


def test_checked_rows_are_split(spark):
    checked = q.staged_review_checks_job(spark, tables_dir("odd"))
    clean = spark.table("staging.clean_reviews").count()
    quarantined = spark.table("staging.quarantined_reviews").count()
    assert clean + quarantined == checked.count()
    assert clean == checked.where("passed").count()


def test_city_file_lines(spark, tmp_path):
    path = tmp_path / "cities.txt"
    path.write_text("Alder Bay  \n\n \t\nRío Celeste\nAlder Bay\n", encoding="utf-8")
    rows = c.city_list(c.read_city_file(spark, str(path))).orderBy("line_no").collect()
    assert [(r.line_no, r.city) for r in rows] == [(1, "Alder Bay"), (4, "Río Celeste"), (5, "Alder Bay")]
    urls = {r.url for r in c.listing_urls(c.city_list(c.read_city_file(spark, str(path)))).collect()}
    assert "https://schools.example.test/california/río-celeste/schools/?gradeLevels=m" in urls
