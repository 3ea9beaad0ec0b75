import duckdb

from schoolscope.operators import reviews as r
from tests.conftest import assert_same_rows, duck, tables_dir

CASES = [
    (r.school_review_counts_job, r.SCHOOL_REVIEW_COUNTS_SQL),
    (r.school_scorecard_job, r.SCHOOL_SCORECARD_SQL),
    (r.highlight_terms_by_category_job, r.HIGHLIGHT_TERMS_BY_CATEGORY_SQL),
    (r.city_rating_distribution_job, r.CITY_RATING_DISTRIBUTION_SQL),
    (r.school_sentiment_ranking_job, r.SCHOOL_SENTIMENT_RANKING_SQL),
    (r.sentiment_by_category_job, r.SENTIMENT_BY_CATEGORY_SQL),
    (r.rating_sentiment_correlation_job, r.RATING_SENTIMENT_CORRELATION_SQL),
    (r.orphan_reviews_job, r.ORPHAN_REVIEWS_SQL),
    (r.schools_without_reviews_job, r.SCHOOLS_WITHOUT_REVIEWS_SQL),
    (r.school_detail_job, r.SCHOOL_DETAIL_SQL),
    (r.frequent_review_terms_job, r.FREQUENT_REVIEW_TERMS_SQL),
    (r.repeated_school_listings_job, r.REPEATED_SCHOOL_LISTINGS_SQL),
    (r.review_volume_daily_job, r.REVIEW_VOLUME_DAILY_SQL),
    (r.first_seen_reviews_job, r.FIRST_SEEN_REVIEWS_SQL),
    (r.shared_review_texts_job, r.SHARED_REVIEW_TEXTS_SQL),
]


def test_review_jobs_match_sql(spark):
    for folder in ("sf0.01", "odd"):
        for job, sql in CASES:
            assert_same_rows(job(spark, tables_dir(folder)), duck(sql, tables_dir(folder)))


def test_distinct_reviews_estimate_within_error(spark):
    folder = tables_dir("sf0.1")
    est = {x.batch_id: (x.rows, x.distinct_texts_estimate)
           for x in r.distinct_reviews_approx_job(spark, folder).collect()}
    exact = duck("SELECT batch_id, count(*) AS n, count(DISTINCT review_text) AS d "
                 "FROM raw_reviews GROUP BY 1", folder)
    errors = []
    for b, n, dcount in exact.itertuples(index=False):
        rows, e = est[b]
        assert rows == n
        errors.append(abs(e - dcount) / dcount)
    assert max(errors) <= 0.05 and sum(errors) / len(errors) <= 0.02
