"""Text cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.strip() understands it: Unicode spaces plus the
# ASCII separators 0x1c-0x1f.
_WS = r"[\s\p{Z}\x{1c}-\x{1f}\x{85}]"
_EDGE_WS = rf"(?U)^{_WS}+|{_WS}+$"
LETTER_RUN = r"\p{L}+"


def strip_space(c) -> Column:
    """Remove leading and trailing white space of every kind (``trim`` only removes spaces)."""
    return F.regexp_replace(_col(c), _EDGE_WS, "")


def letter_tokens(c) -> Column:
    """Maximal runs of Unicode letters of the lower-cased text."""
    return F.regexp_extract_all(F.lower(_col(c)), F.lit(LETTER_RUN), 0)


def clean_address(c) -> Column:
    """Text before the first bullet, stripped."""
    return strip_space(F.substring_index(_col(c), "•", 1))


DECIMAL = r"^[+-]?(\d+(\.\d*)?|\.\d+)$"


def decimal_number(c) -> Column:
    """Stripped text as a double when it is a plain decimal number, else NULL.

    Words such as 'NR', 'NaN' or '' give NULL rather than failing the query.
    """
    text = strip_space(_col(c))
    return F.when(text.rlike(DECIMAL), text.try_cast("double"))


def parse_rating(c) -> Column:
    """Rating text to a number: the text before the first '/', as in '8/10'."""
    return decimal_number(F.substring_index(_col(c), "/", 1))


def city_slug(c) -> Column:
    """Lower-case the city and turn each space into '-'."""
    return F.translate(F.lower(_col(c)), " ", "-")


def types_to_string(c="school_types") -> Column:
    """School types joined by ',' (NULL stays NULL, an empty list gives '')."""
    return F.array_join(_col(c), ",")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c
