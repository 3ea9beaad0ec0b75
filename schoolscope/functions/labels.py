"""Labels and flags derived from ratings, types, polarity and position."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The four grade labels as the listing site writes them (exact, case-sensitive),
# keyed by the flag column they set.
GRADE_LABELS = {
    "is_prek": "Pre-K",
    "is_elementary": "Elementary school",
    "is_middle": "Middle school",
    "is_high": "High school",
}

# Sector chip texts (compared ignoring case), keyed by the flag column they set.
SECTOR_LABELS = {
    "is_private": "private",
    "is_public_district": "public district",
    "is_public_charter": "public charter",
}

# Score categories and their map colours.
DATA_NOT_AVAILABLE = "Data Not Available"
BELOW, AVERAGE, ABOVE = "Below Average", "Average", "Above Average"
CATEGORY_COLORS = {BELOW: "crimson", AVERAGE: "orange", ABOVE: "lightskyblue",
                   DATA_NOT_AVAILABLE: "grey"}


def score_category(rating) -> Column:
    """NULL: 'Data Not Available'; at most 4: below; 5 to 6: average; else above.

    The thresholds leave a gap on purpose, so 4.5 is 'Above Average'.
    """
    r = _col(rating)
    return (F.when(r.isNull(), F.lit(DATA_NOT_AVAILABLE))
            .when(r <= 4, F.lit(BELOW))
            .when((r >= 5) & (r <= 6), F.lit(AVERAGE))
            .otherwise(F.lit(ABOVE)))


def sentiment_label(polarity) -> Column:
    """'Positive' above zero, 'Negative' below, 'Neutral' at zero; NULL stays NULL."""
    p = _col(polarity)
    return (F.when(p > 0, F.lit("Positive")).when(p < 0, F.lit("Negative"))
            .when(p == 0, F.lit("Neutral")))


def grade_flag_columns(types="school_types") -> dict[str, Column]:
    """Exact membership of each grade label; a NULL list gives false."""
    t = _col(types)
    return {flag: F.coalesce(F.array_contains(t, label), F.lit(False))
            for flag, label in GRADE_LABELS.items()}


def sector_flag_columns(types="school_types") -> dict[str, Column]:
    """Some type equals the sector label ignoring case; false otherwise."""
    t = _col(types)
    return {flag: F.coalesce(F.exists(t, lambda x: F.lower(x) == label), F.lit(False))
            for flag, label in SECTOR_LABELS.items()}


def round_half_up(c, places: int) -> Column:
    """Round half away from zero (Spark's ``round``), on an exact decimal."""
    return F.round(_col(c).cast("decimal(38,18)"), places)


def coordinates_text(lat="latitude", lon="longitude") -> Column:
    """'lat, lon' with both rounded half away from zero to exactly 6 decimals."""
    fmt = [round_half_up(c, 6).cast("decimal(20,6)").cast("string") for c in (lat, lon)]
    return F.when(_col(lat).isNotNull() & _col(lon).isNotNull(),
                  F.concat(fmt[0], F.lit(", "), fmt[1]))


def category_color(category="score_category") -> Column:
    c = _col(category)
    expr = F.when(F.lit(False), F.lit(None).cast("string"))
    for label, color in CATEGORY_COLORS.items():
        expr = expr.when(c == label, F.lit(color))
    return expr


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c
