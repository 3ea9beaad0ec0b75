"""Schools on the map: missing positions filled in, and points grouped into map tiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from schoolscope.functions import coordinates_text
from schoolscope.operators.enrich import geocode
from schoolscope.schemas import STAGED_SCHOOL_COLUMNS
from schoolscope.sources.tables import overwrite_table, read_table

CATEGORIES = {"below_average": "Below Average", "average": "Average", "above_average": "Above Average",
              "not_available": "Data Not Available"}
MIN_ZOOM = 0
MAX_ZOOM = 14


def fill_missing_positions(schools: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Staged schools with a position wherever one can be found, and ``position_source``.

    A row keeps its own position ('stage').  Without one it takes that of
    another row of the same school ('same_school': least latitude, then
    longitude), else the gazetteer's ('gazetteer'), else none ('none').  Half a
    position counts as none.
    """
    def position(lat: str, lon: str):
        both = F.col(lat).isNotNull() & F.col(lon).isNotNull()
        return F.when(both, F.struct(F.col(lat).alias("latitude"), F.col(lon).alias("longitude")))

    staged = schools.withColumn("__own", position("latitude", "longitude")).drop("latitude", "longitude")
    known = (staged.where(F.col("__own").isNotNull() & F.col("school_name").isNotNull() & F.col("address").isNotNull())
             .groupBy("school_name", "address").agg(F.min("__own").alias("__same")))
    places = gazetteer.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    found = (geocode(staged.join(known, ["school_name", "address"], "left"), places)
             .withColumn("__place", position("latitude", "longitude")))
    source = (F.when(F.col("__own").isNotNull(), "stage").when(F.col("__same").isNotNull(), "same_school")
              .when(F.col("__place").isNotNull(), "gazetteer").otherwise("none"))
    chosen = F.coalesce("__own", "__same", "__place")
    return (found.withColumns({"position_source": source, "latitude": chosen["latitude"],
                               "longitude": chosen["longitude"]})
            .withColumn("coordinates", F.when(F.col("position_source") == "stage", F.col("coordinates"))
                        .otherwise(coordinates_text()))
            .select(*schools.columns, "position_source"))


def map_tiles(schools: DataFrame, min_zoom: int = MIN_ZOOM, max_zoom: int = MAX_ZOOM) -> DataFrame:
    """Counts and means of the schools in each web map tile, for every zoom level.

    A tile consists of four tiles of the next level.  Schools are therefore
    summed up once, at the highest zoom, and the other levels follow from
    those sums.
    """
    tiles = 2.0 ** max_zoom
    p = F.radians("latitude")
    x = F.floor(tiles * (F.col("longitude") + 180) / 360)
    y = F.floor(tiles * (1 - F.log(F.tan(p) + 1 / F.cos(p)) / F.pi()) / 2)
    located = schools.where(F.col("latitude").between(-85, 85) & (F.col("longitude") >= -180)
                            & (F.col("longitude") < 180))
    finest = located.groupBy(x.alias("fine_x"), y.alias("fine_y")).agg(
        F.count(F.lit(1)).alias("points"), F.sum("latitude").alias("latitudes"),
        F.sum("longitude").alias("longitudes"), F.sum("composite_score").alias("composites"),
        F.count("composite_score").alias("scored"),
        *[F.count_if(F.col("score_category") == label).alias(name) for name, label in CATEGORIES.items()])
    levels = finest.withColumn("zoom", F.explode(F.sequence(F.lit(min_zoom), F.lit(max_zoom))))
    width = F.pow(F.lit(2.0), F.lit(max_zoom) - F.col("zoom"))
    return (levels.groupBy("zoom", F.floor(F.col("fine_x") / width).cast("int").alias("x"),
                           F.floor(F.col("fine_y") / width).cast("int").alias("y"))
            .agg(F.sum("points").alias("points"),
                 (F.sum("latitudes") / F.sum("points")).alias("latitude"),
                 (F.sum("longitudes") / F.sum("points")).alias("longitude"),
                 F.try_divide(F.sum("composites"), F.sum("scored")).alias("average_composite"),
                 *[F.sum(name).alias(name) for name in CATEGORIES]))


def fill_missing_positions_job(spark: SparkSession, tables: str,
                               table: str = "staging.located_schools") -> DataFrame:
    """Write the whole school stage with filled positions and return where each school lies."""
    filled = fill_missing_positions(read_table(spark, tables, "staged_schools", STAGED_SCHOOL_COLUMNS),
                                    read_table(spark, tables, "gazetteer"))
    overwrite_table(filled, table)
    return spark.table(table).select("school_name", "address", "city", "school_link", "latitude", "longitude",
                                     "position_source")


def map_tiles_job(spark: SparkSession, tables: str) -> DataFrame:
    """Map tiles of all staged schools."""
    return map_tiles(read_table(spark, tables, "staged_schools",
                                ["latitude", "longitude", "composite_score", "score_category"]))


# DuckDB statements that state what the jobs return -----------------------------

FILL_MISSING_POSITIONS_SQL = """
WITH same AS (SELECT school_name, address, min((latitude, longitude)) AS p FROM staged_schools
              WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND school_name IS NOT NULL
                AND address IS NOT NULL GROUP BY 1, 2),
place AS (SELECT lower(trim(address)) AS k, latitude, longitude FROM gazetteer
          QUALIFY row_number() OVER (PARTITION BY lower(trim(address)) ORDER BY importance DESC, place_id) = 1),
j AS (SELECT s.school_name, s.address, s.city, s.school_link, s.latitude AS lat, s.longitude AS lon,
             s.latitude IS NOT NULL AND s.longitude IS NOT NULL AS own,
             (same.p)[1] AS same_lat, (same.p)[2] AS same_lon, place.latitude AS place_lat, place.longitude AS place_lon
      FROM staged_schools s
      LEFT JOIN same ON same.school_name = s.school_name AND same.address = s.address
      LEFT JOIN place ON place.k = lower(trim(s.address)))
SELECT school_name, address, city, school_link,
       CASE WHEN own THEN lat ELSE coalesce(same_lat, place_lat) END AS latitude,
       CASE WHEN own THEN lon ELSE coalesce(same_lon, place_lon) END AS longitude,
       CASE WHEN own THEN 'stage' WHEN same_lat IS NOT NULL THEN 'same_school'
            WHEN place_lat IS NOT NULL THEN 'gazetteer' ELSE 'none' END AS position_source
FROM j
"""

MAP_TILES_SQL = f"""
SELECT zoom::INT AS zoom,
       floor(pow(2, zoom) * (longitude + 180) / 360)::INT AS x,
       floor(pow(2, zoom) * (1 - ln(tan(radians(latitude)) + 1 / cos(radians(latitude))) / pi()) / 2)::INT AS y,
       count(*) AS points, avg(latitude) AS latitude, avg(longitude) AS longitude,
       avg(composite_score) AS average_composite,
       count(*) FILTER (WHERE score_category = 'Below Average') AS below_average,
       count(*) FILTER (WHERE score_category = 'Average') AS average,
       count(*) FILTER (WHERE score_category = 'Above Average') AS above_average,
       count(*) FILTER (WHERE score_category = 'Data Not Available') AS not_available
FROM staged_schools, range({MIN_ZOOM}, {MAX_ZOOM + 1}) AS z(zoom)
WHERE latitude BETWEEN -85 AND 85 AND longitude >= -180 AND longitude < 180
GROUP BY 1, 2, 3
"""
