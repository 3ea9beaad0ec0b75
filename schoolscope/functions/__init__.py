"""Column expressions shared by the jobs: keys, text cleaning and labels."""

from schoolscope.functions.keys import normalized_school_id, review_key, school_id
from schoolscope.functions.labels import (
    category_color,
    coordinates_text,
    grade_flag_columns,
    score_category,
    sector_flag_columns,
    sentiment_label,
)
from schoolscope.functions.text import (
    city_slug,
    clean_address,
    decimal_number,
    letter_tokens,
    parse_rating,
    strip_space,
    types_to_string,
)

__all__ = [
    "category_color", "city_slug", "clean_address", "coordinates_text", "decimal_number",
    "grade_flag_columns", "letter_tokens", "normalized_school_id", "parse_rating",
    "review_key", "school_id", "score_category", "sector_flag_columns", "sentiment_label",
    "strip_space", "types_to_string",
]
