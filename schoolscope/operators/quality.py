"""Validation of staged rows and coverage reports.

Checks run as column expressions on each row and collect the names of the
failed checks in a fixed order; clean rows and quarantined rows are written
to separate tables so downstream jobs read only clean data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from schoolscope.functions import score_category, sentiment_label, strip_space
from schoolscope.functions.labels import GRADE_LABELS
from schoolscope.operators.enrich import address_key, resolved_gazetteer, run_rows
from schoolscope.session import computed_once
from schoolscope.sources.tables import overwrite_table, read_table


def _blank(c: str) -> Column:
    return F.col(c).isNull() | (strip_space(c) == "")


def _outside(c: str, lo: float, hi: float) -> Column:
    return F.coalesce((F.col(c) < lo) | (F.col(c) > hi), F.lit(False))


def _reasons(checks: list[tuple[str, Column]]) -> Column:
    flagged = F.array(*[F.when(cond, F.lit(name)) for name, cond in checks])
    return F.filter(flagged, lambda x: x.isNotNull())


def school_checks(schools: DataFrame) -> DataFrame:
    """All 26 columns plus ``reasons`` (failed checks) and ``passed``."""
    ratings = ["gso_rating", "academic_progress", "test_scores", "equity_scores"]
    lat, lon = F.col("latitude"), F.col("longitude")
    flag_mismatch = F.lit(False)
    for flag, label in GRADE_LABELS.items():
        expected = F.coalesce(F.array_contains("school_types", label), F.lit(False))
        flag_mismatch = flag_mismatch | F.coalesce(F.col(flag) != expected, F.lit(False))
    checks = [
        ("missing_name", _blank("school_name")),
        ("missing_address", _blank("address")),
        ("rating_range", F.greatest(*[_outside(c, 1, 10) for c in ratings])),
        ("star_range", _outside("star_rating", 1, 5)),
        ("bad_position", (lat.isNull() != lon.isNull()) | _outside("latitude", -90, 90)
         | _outside("longitude", -180, 180)),
        ("flag_mismatch", flag_mismatch),
        ("category_mismatch", ~F.col("score_category").eqNullSafe(score_category(F.col("gso_rating")))),
    ]
    return (schools.withColumn("reasons", _reasons(checks))
            .withColumn("passed", F.size("reasons") == 0))


def review_checks(reviews: DataFrame) -> DataFrame:
    """All 10 columns plus ``reasons`` (failed checks) and ``passed``."""
    checks = [
        ("missing_review", _blank("review")),
        ("missing_school", F.col("school_name").isNull() | F.col("address").isNull()),
        ("polarity_range", _outside("polarity", -1, 1)),
        ("subjectivity_range", _outside("subjectivity", 0, 1)),
        ("sentiment_mismatch", ~F.col("sentiment").eqNullSafe(sentiment_label(F.col("polarity")))),
    ]
    return (reviews.withColumn("reasons", _reasons(checks))
            .withColumn("passed", F.size("reasons") == 0))


def split_checked(checked: DataFrame, clean_table: str, quarantine_table: str) -> None:
    """Write passing rows (without the check columns) and failing rows with reasons."""
    overwrite_table(checked.where("passed").drop("reasons", "passed"), clean_table)
    overwrite_table(checked.where(~F.col("passed")), quarantine_table)


def geocode_coverage(raw: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Per city of the latest run: addresses resolved, missed or ambiguous.

    One scan of the run: rows are counted per (city, address), NULL address
    included, then the non-NULL addresses meet the per-key gazetteer counts.
    """
    per_address = (run_rows(raw, None).groupBy("city", "address")
                   .agg(F.count(F.lit(1)).alias("n"))
                   .withColumn("addr_key", address_key("address")))
    matched = per_address.join(resolved_gazetteer(gazetteer).select("addr_key", "candidates"),
                               "addr_key", "left")
    has = F.col("address").isNotNull()
    stats = matched.groupBy("city").agg(
        F.coalesce(F.sum(F.when(~has, F.col("n"))), F.lit(0)).alias("null_address_rows"),
        F.count_if(has).alias("addresses"),
        F.count_if(has & F.col("candidates").isNotNull()).alias("matched"),
        F.count_if(has & (F.col("candidates") > 1)).alias("ambiguous"))
    return stats.select(
        "city", F.col("null_address_rows").cast("long"), "addresses", "matched", "ambiguous",
        (F.col("addresses") - F.col("matched")).alias("unmatched"),
        F.try_divide(F.col("matched").cast("double"), F.col("addresses")).alias("match_rate"))


def staged_school_checks_job(spark: SparkSession, tables: str,
                             clean_table: str = "staging.clean_schools",
                             quarantine_table: str = "staging.quarantined_schools") -> DataFrame:
    checked = computed_once(school_checks(read_table(spark, tables, "staged_schools")))
    split_checked(checked, clean_table, quarantine_table)
    return checked


def staged_review_checks_job(spark: SparkSession, tables: str,
                             clean_table: str = "staging.clean_reviews",
                             quarantine_table: str = "staging.quarantined_reviews") -> DataFrame:
    checked = computed_once(review_checks(read_table(spark, tables, "staged_reviews")))
    split_checked(checked, clean_table, quarantine_table)
    return checked


def geocode_coverage_job(spark: SparkSession, tables: str) -> DataFrame:
    return geocode_coverage(read_table(spark, tables, "raw_schools"),
                            read_table(spark, tables, "gazetteer"))


_BLANK = "({c} IS NULL OR regexp_replace({c}, '^[\\s\\p{{Z}}]+|[\\s\\p{{Z}}]+$', '', 'g') = '')"
_OUT = "coalesce({c} < {lo} OR {c} > {hi}, false)"


def _reasons_sql(checks: list[tuple[str, str]]) -> str:
    parts = ", ".join(f"CASE WHEN {cond} THEN '{name}' END" for name, cond in checks)
    return f"list_filter([{parts}], lambda x: x IS NOT NULL)"


_FLAG = " OR ".join(
    f"coalesce({flag} <> coalesce(list_contains(school_types, '{label}'), false), false)"
    for flag, label in GRADE_LABELS.items())
_CAT = ("CASE WHEN gso_rating IS NULL THEN 'Data Not Available' WHEN gso_rating <= 4 THEN 'Below Average'"
        " WHEN gso_rating >= 5 AND gso_rating <= 6 THEN 'Average' ELSE 'Above Average' END")
_SCHOOL_REASONS = _reasons_sql([
    ("missing_name", _BLANK.format(c="school_name")),
    ("missing_address", _BLANK.format(c="address")),
    ("rating_range", " OR ".join(_OUT.format(c=c, lo=1, hi=10) for c in
                                 ["gso_rating", "academic_progress", "test_scores", "equity_scores"])),
    ("star_range", _OUT.format(c="star_rating", lo=1, hi=5)),
    ("bad_position", "((latitude IS NULL) <> (longitude IS NULL)) OR "
     + _OUT.format(c="latitude", lo=-90, hi=90) + " OR " + _OUT.format(c="longitude", lo=-180, hi=180)),
    ("flag_mismatch", _FLAG),
    ("category_mismatch", f"score_category IS DISTINCT FROM ({_CAT})"),
])
_REVIEW_REASONS = _reasons_sql([
    ("missing_review", _BLANK.format(c="review")),
    ("missing_school", "school_name IS NULL OR address IS NULL"),
    ("polarity_range", _OUT.format(c="polarity", lo=-1, hi=1)),
    ("subjectivity_range", _OUT.format(c="subjectivity", lo=0, hi=1)),
    ("sentiment_mismatch", "sentiment IS DISTINCT FROM (CASE WHEN polarity > 0 THEN 'Positive' "
     "WHEN polarity < 0 THEN 'Negative' WHEN polarity = 0 THEN 'Neutral' END)"),
])

STAGED_SCHOOL_CHECKS_SQL = f"""
SELECT *, len(reasons) = 0 AS passed FROM (SELECT *, {_SCHOOL_REASONS} AS reasons FROM staged_schools)
"""

STAGED_REVIEW_CHECKS_SQL = f"""
SELECT *, len(reasons) = 0 AS passed FROM (SELECT *, {_REVIEW_REASONS} AS reasons FROM staged_reviews)
"""

GEOCODE_COVERAGE_SQL = """
WITH run AS (SELECT batch_id FROM raw_schools ORDER BY extracted_at DESC, batch_id DESC LIMIT 1),
r AS (SELECT * FROM raw_schools WHERE batch_id = (SELECT batch_id FROM run)),
g AS (SELECT lower(regexp_replace(address, '^[\\s\\p{Z}]+|[\\s\\p{Z}]+$', '', 'g')) AS k, count(*) AS n
      FROM gazetteer GROUP BY 1),
a AS (SELECT DISTINCT city, address FROM r WHERE address IS NOT NULL),
m AS (SELECT a.city, count(*) AS addresses, count(g.n) AS matched, count(*) FILTER (WHERE g.n > 1) AS ambiguous
      FROM a LEFT JOIN g ON g.k = lower(regexp_replace(a.address, '^[\\s\\p{Z}]+|[\\s\\p{Z}]+$', '', 'g'))
      GROUP BY 1),
nn AS (SELECT city, count(*) FILTER (WHERE address IS NULL) AS null_address_rows FROM r GROUP BY 1)
SELECT nn.city, nn.null_address_rows::BIGINT AS null_address_rows,
       coalesce(m.addresses, 0)::BIGINT AS addresses, coalesce(m.matched, 0)::BIGINT AS matched,
       coalesce(m.ambiguous, 0)::BIGINT AS ambiguous,
       (coalesce(m.addresses, 0) - coalesce(m.matched, 0))::BIGINT AS unmatched,
       m.matched::DOUBLE / nullif(m.addresses, 0) AS match_rate
FROM nn LEFT JOIN m ON nn.city IS NOT DISTINCT FROM m.city
"""
