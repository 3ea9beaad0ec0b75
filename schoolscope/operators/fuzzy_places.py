"""Coordinates for addresses with typing errors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from schoolscope.functions import strip_space

#: Characters that may be added, removed or replaced.
MAX_EDITS = 2


def plain_address(address: str) -> Column:
    """The address in lower case without outer white space."""
    return strip_space(F.lower(address))


def _house(text: str) -> Column:
    """The first number of an address; '' without one."""
    return F.regexp_extract(text, "[0-9]+", 0)


def _border(size: Column, part: Column, edits: int) -> Column:
    """Where a part begins when a text of this size is cut into one part more than there may be edits."""
    return F.floor(part * size / (edits + 1)).cast("int")


def close_texts(queries: DataFrame, texts: DataFrame, edits: int = MAX_EDITS) -> DataFrame:
    """All pairs of a ``query`` and a ``text`` with the same first number and at most ``edits`` edits between them.

    Every text is cut into ``edits + 1`` parts.  A close query holds one of
    them unchanged, with no more edits before it than there are parts before
    it and no more after it than parts after it; that bounds how far it has
    moved.  Only pairs that share such a part are compared.  A query has far
    more parts than its size tells, so they are never collected for a broadcast.
    """
    size, part = F.col("size"), F.col("part")
    begin, width = _border(size, part, edits), _border(size, part + 1, edits) - _border(size, part, edits)
    parts = F.explode(F.array(*map(F.lit, range(edits + 1))))
    indexed = (texts.withColumn("size", F.length("text")).withColumn("part", parts)
               .select("text", "size", "part", _house("text").alias("house"), F.substr("text", begin + 1, width).alias("piece")))
    length = F.length("query")
    longer, after = length - size, edits - part
    moves = F.sequence(F.greatest(-part, longer - after), F.least(part, longer + after))
    sought = (queries.withColumn("size", F.explode(F.sequence(F.greatest(length - edits, F.lit(0)), length + edits)))
              .withColumn("part", parts).withColumn("move", F.explode(moves)).withColumn("at", begin + F.col("move"))
              .where((F.col("at") >= 0) & (F.col("at") + width <= length))
              .select("query", "size", "part", _house("query").alias("house"), F.substr("query", F.col("at") + 1, width).alias("piece")))
    found = sought.hint("merge").join(indexed, ["size", "part", "house", "piece"]).select("query", "text")
    return found.withColumn("edits", F.levenshtein("query", "text", edits)).where(F.col("edits") >= 0).distinct()


def geocode_tolerant(addresses: DataFrame, gazetteer: DataFrame, edits: int = MAX_EDITS) -> DataFrame:
    """Append the best gazetteer place of every ``query``: ``place_id``, ``latitude``, ``longitude`` and ``edits``.

    Case and outer white space don't count.  Fewest edits win, then the
    highest importance, then the smallest ``place_id``; without a place within
    ``edits`` edits and with the same house number all four are NULL.
    """
    order = F.struct((-F.col("importance")).alias("less"), "place_id", "latitude", "longitude")
    places = gazetteer.groupBy(plain_address("address").alias("text")).agg(F.min(order).alias("place"))
    queries = addresses.where(F.col("query").isNotNull()).select("query").distinct()
    best = (close_texts(queries, places.select("text"), edits).join(places.hint("merge"), "text")
            .groupBy("query").agg(F.min(F.struct("edits", "place")).alias("best")))
    return (addresses.join(best.hint("merge"), "query", "left")
            .select(*addresses.columns, "best.place.place_id", "best.place.latitude", "best.place.longitude", "best.edits"))
