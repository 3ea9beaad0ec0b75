"""Surrogate keys for schools and reviews."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from schoolscope.functions.text import strip_space


def school_id(name="school_name", address="address") -> Column:
    """MD5 hex of ``name || '-' || address``; NULL when either part is NULL.

    No trimming or case folding, so ``a-b`` + ``c`` and ``a`` + ``b-c``
    collide, exactly as the warehouse models key their dimensions.
    """
    return F.md5(F.concat(_col(name), F.lit("-"), _col(address)))


def normalized_school_id(*parts) -> Column:
    """MD5 hex of the lower-cased parts without outer spaces, joined with no separator.

    Defaults to name, address, city and coordinates; NULL if any part is NULL.
    """
    cols = parts or ("school_name", "address", "city", "coordinates")
    return F.md5(F.concat(*[F.lower(F.trim(_col(c))) for c in cols]))


NULL_MARK = "\u0000"


def review_key(name="school_name", address="address", review="review",
               polarity="polarity") -> Column:
    """Hash text identifying a review record.

    Name, address and review are compared as exact text, polarity after
    rounding half away from zero to 6 decimals; NULL parts get a marker so
    NULL equals NULL and differs from every text.
    """
    pol = F.round(_col(polarity), 6).cast("decimal(20,6)").cast("string")
    parts = [_col(name), _col(address), _col(review), pol]
    marked = [F.coalesce(F.concat(F.lit("v"), p), F.lit(NULL_MARK)) for p in parts]
    return F.sha2(F.concat_ws(NULL_MARK + "|", *marked), 256)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c
