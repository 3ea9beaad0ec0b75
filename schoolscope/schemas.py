"""Canonical table schemas.

``staged_schools`` and ``staged_reviews`` follow the warehouse model's column
names; the raw tables follow the scrapers' output.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, D, B = T.StringType(), T.DoubleType(), T.BooleanType()
STRINGS = T.ArrayType(T.StringType())


def struct(fields) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


RAW_SCHOOLS = struct([
    ("school_name", S), ("address", S), ("gs_rating", S), ("academic_progress", S),
    ("test_scores", S), ("equity_scores", S), ("school_types", STRINGS), ("star_rating", S),
    ("review_link", S), ("school_link", S), ("city", S), ("batch_id", S),
    ("extracted_at", T.TimestampType()),
])

RAW_REVIEWS = struct([
    ("school_name", S), ("address", S), ("review_text", S), ("batch_id", S),
    ("extracted_at", T.TimestampType()),
])

STAGED_SCHOOLS = struct([
    ("school_name", S), ("address", S), ("gso_rating", D), ("academic_progress", D),
    ("test_scores", D), ("equity_scores", D), ("school_types", STRINGS), ("star_rating", D),
    ("review_link", S), ("school_link", S), ("city", S), ("is_prek", B),
    ("is_elementary", B), ("is_middle", B), ("is_high", B), ("normalized_test_scores", D),
    ("normalized_academic_progress", D), ("normalized_equity_scores", D),
    ("composite_score", D), ("score_category", S), ("coordinates", S), ("latitude", D),
    ("longitude", D), ("is_private", B), ("is_public_district", B), ("is_public_charter", B),
])

STAGED_REVIEWS = struct([
    ("school_name", S), ("address", S), ("review", S), ("processed_review", S),
    ("polarity", D), ("subjectivity", D), ("sentiment", S), ("highlights", S),
    ("positive_highlights", S), ("negative_highlights", S),
])

STAGED_SCHOOL_COLUMNS = STAGED_SCHOOLS.fieldNames()
STAGED_REVIEW_COLUMNS = STAGED_REVIEWS.fieldNames()

# The eleven scraped columns that the enrichment copies unchanged.
RAW_SCHOOL_COPIED = RAW_SCHOOLS.fieldNames()[:11]

GRADE_FLAGS = ["is_prek", "is_elementary", "is_middle", "is_high"]
SECTOR_FLAGS = ["is_private", "is_public_district", "is_public_charter"]
