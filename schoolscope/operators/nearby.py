"""The nearest alternatives of every school."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from schoolscope.functions.labels import GRADE_LABELS
from schoolscope.session import checkpoint_root
from schoolscope.sources.tables import read_table, union_batches

EARTH_RADIUS_M = 6_371_000
#: Edges of the search cells as parts of the earth's radius, from about 50 m up to one that holds everything.
CELL_SIZES = [2.0 ** k for k in range(-17, 3)]
#: A cell is well filled with so many places for each one that is wanted.
FILLED = 3


def located_schools(schools: DataFrame) -> DataFrame:
    """One row per school with a valid position: its key, best composite score and grade levels.

    The position is that of the row with the smallest latitude, then
    longitude.  A school serves a level if one of its rows has the flag set
    or unknown.
    """
    valid = F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)
    levels = F.array_compact(F.array(*[F.when(F.bool_or(F.coalesce(F.col(flag), F.lit(True))), F.lit(k))
                                       for k, flag in enumerate(GRADE_LABELS)]))
    return (schools.where(F.col("school_name").isNotNull() & F.col("address").isNotNull())
            .groupBy("school_name", "address")
            .agg(F.min(F.when(valid, F.struct("latitude", "longitude"))).alias("position"),
                 F.max("composite_score").alias("composite_score"), levels.alias("levels"))
            .where("position IS NOT NULL"))


def _on_sphere(lat: Column, lon: Column) -> list[Column]:
    """The position in space on a ball of radius 1, so that poles and the date line are places like any other."""
    lat, lon = F.radians(lat), F.radians(lon)
    return [F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)]


def distance_m(lat: Column, lon: Column, other_lat: Column, other_lon: Column) -> Column:
    """Great-circle distance in whole metres."""
    half = [F.sin((F.radians(b) - F.radians(a)) / 2) for a, b in ((lat, other_lat), (lon, other_lon))]
    part = half[0] * half[0] + F.cos(F.radians(lat)) * F.cos(F.radians(other_lat)) * half[1] * half[1]
    return F.round(2 * EARTH_RADIUS_M * F.asin(F.sqrt(F.least(F.lit(1.0), part)))).cast("long")


def _cells(shift: float = 0.0) -> list[Column]:
    """The cell of a place among those of its ``edge``."""
    return [F.floor(F.col(c) / F.col("edge") - shift).alias(f"c{c}") for c in "xyz"]


def _with_edges(places: DataFrame, edges: list[float]) -> DataFrame:
    return places.withColumn("edge", F.explode(F.array(*map(F.lit, edges))))


def nearest_by_level(places: DataFrame, k: int) -> DataFrame:
    """For every place and level the ``k`` nearest others of that level, ties included.

    ``places`` has ``id``, ``level``, ``lat`` and ``lon``.  Space is cut into
    cells of many sizes.  Each place starts with the smallest of its own cells
    that is well filled, so it meets a similar number of others in a crowded
    city and in the country.  It looks into the eight cells around it, which
    hold everything within half a cell's edge.  If fewer than ``k`` others are
    that close, cells four times as wide are sure to hold them, as they reach
    beyond the corners of the filled cell.  Pairs that such a place found
    before come again.
    """
    checkpoint_root(places.sparkSession)
    places = (places.withColumns(dict(zip("xyz", _on_sphere(F.col("lat"), F.col("lon"))))).checkpoint())
    whole, cell = CELL_SIZES[-1], ["level", "edge", "cx", "cy", "cz"]
    own = _with_edges(places, CELL_SIZES).select("id", "level", "edge", *_cells())
    filled = own.groupBy(*cell).agg(F.count("id").alias("n")).where(F.col("n") >= FILLED * (k + 1))
    start = own.join(filled, cell, "left_semi").groupBy("id", "level").agg(F.min("edge").alias("edge"))
    waiting = places.join(start, ["id", "level"], "left").fillna(whole, "edge").checkpoint()
    nearest, found = Window.partitionBy("id", "level").orderBy("distance_m"), []
    sure = 2 * EARTH_RADIUS_M * F.asin(F.least(F.lit(1.0), F.col("edge") / 4))
    while edges := [r.edge for r in waiting.select("edge").distinct().collect()]:
        around = waiting.select("id", "level", "edge", "lat", "lon", *_cells(0.5))
        for c in "xyz":
            around = around.withColumn(f"c{c}", F.explode(F.array(F.col(f"c{c}"), F.col(f"c{c}") + 1)))
        others = _with_edges(places, edges).select(F.col("id").alias("other"), "level", "edge", F.col("lat").alias("lat2"),
                                                   F.col("lon").alias("lon2"), *_cells())
        found.append(around.join(others.hint("merge"), cell).where("id != other")
                     .withColumn("distance_m", distance_m(F.col("lat"), F.col("lon"), F.col("lat2"), F.col("lon2")))
                     .where((F.col("edge") == whole) | (F.col("distance_m") + 1 <= sure))
                     .withColumn("place", F.rank().over(nearest)).where(F.col("place") <= k)
                     .select("id", "level", "other", "distance_m").checkpoint())
        done = found[-1].groupBy("id", "level").agg(F.count("other").alias("n")).where(F.col("n") >= k)
        waiting = (waiting.where(F.col("edge") < whole).join(done, ["id", "level"], "left_anti")
                   .withColumn("edge", F.least(F.col("edge") * 4, F.lit(whole))).checkpoint())
    return union_batches(*found) if found else places.selectExpr("id", "level", "id AS other", "0L AS distance_m")


def nearby_schools(schools: DataFrame, k: int = 5) -> DataFrame:
    """For every located school the ``k`` nearest others that share a grade level with it, ties included.

    ``rank`` is 1 plus the number of candidates that are closer in whole
    metres.  Schools without candidates have no row.
    """
    checkpoint_root(schools.sparkSession)
    known = located_schools(schools).withColumn("id", F.monotonically_increasing_id()).checkpoint()
    places = known.select("id", F.explode("levels").alias("level"), F.col("position.latitude").alias("lat"),
                          F.col("position.longitude").alias("lon"))
    rank = F.rank().over(Window.partitionBy("id").orderBy("distance_m"))
    pairs = (nearest_by_level(places, k).select("id", "other", "distance_m").distinct()
             .withColumn("rank", rank).where(F.col("rank") <= k))
    own = known.select("id", "school_name", "address", "composite_score")
    near = known.select(F.col("id").alias("other"), F.col("school_name").alias("nearby_name"),
                        F.col("address").alias("nearby_address"), F.col("composite_score").alias("nearby_composite_score"))
    return (pairs.join(own, "id").join(near, "other")
            .select("school_name", "address", "composite_score", "nearby_name", "nearby_address", "nearby_composite_score",
                    "distance_m", "rank"))


def nearby_schools_job(spark: SparkSession, tables: str) -> DataFrame:
    """The five nearest alternatives of every staged school."""
    return nearby_schools(read_table(spark, tables, "staged_schools"))
