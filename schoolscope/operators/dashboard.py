"""The school dashboard as DataFrame operators.

The dashboard works on located staged schools (both coordinates present)
with missing grade and sector flags read as true.  :class:`Dashboard` caches
those base rows once, so every filter change reuses them; each figure is a
DataFrame computed from the filtered rows.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from schoolscope.functions import category_color
from schoolscope.functions.labels import ABOVE, BELOW, DATA_NOT_AVAILABLE
from schoolscope.operators.ranking import global_rank, rank_within
from schoolscope.schemas import GRADE_FLAGS, SECTOR_FLAGS, STAGED_SCHOOL_COLUMNS
from schoolscope.sources.tables import read_table

ALL = "All"
# Filter choices and the flag column each one tests.
GRADE_CHOICES = {"Pre-K": "is_prek", "Elementary": "is_elementary", "Middle": "is_middle",
                 "High": "is_high"}
SECTOR_CHOICES = {"Private": "is_private", "Public District": "is_public_district",
                  "Public Charter": "is_public_charter"}

KPI_COLUMNS = ["average_composite", "top_performers", "rated_count", "needing_attention",
               "needing_attention_pct", "above_average", "above_average_pct"]
TABLE_COLUMNS = ["school_name", "city", "address", "academic_progress", "test_scores",
                 "star_rating", "score_category", "composite_score", "latitude", "longitude"]


@dataclass(frozen=True)
class Filters:
    """The dashboard's six controls; the defaults keep every located row."""
    search: str = ""
    cities: tuple = (ALL,)
    category: str = ALL
    grades: tuple = (ALL,)
    sectors: tuple = (ALL,)
    include_unrated: bool = True

    def predicate(self) -> Column:
        conds = [F.lit(True)]
        if self.search:
            conds.append(F.col("school_name").rlike("(?iu)" + self.search))
        if ALL not in self.cities:
            conds.append(F.col("city").isin(list(self.cities)) if self.cities else F.lit(False))
        if self.category != ALL:
            conds.append(F.col("score_category") == self.category)
        for chosen, choices in ((self.grades, GRADE_CHOICES), (self.sectors, SECTOR_CHOICES)):
            if chosen and ALL not in chosen:
                conds.append(reduce(or_, [F.col(choices[c]) for c in chosen]))
        if not self.include_unrated:
            conds.append(~F.col("score_category").eqNullSafe(DATA_NOT_AVAILABLE))
        return reduce(lambda a, b: a & b, conds)


def located_schools(schools: DataFrame) -> DataFrame:
    """Rows with both coordinates, flags coerced (a missing flag reads as true)."""
    coerced = {c: F.coalesce(F.col(c).cast("boolean"), F.lit(True))
               for c in GRADE_FLAGS + SECTOR_FLAGS}
    return (schools.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
            .withColumns(coerced).select(*STAGED_SCHOOL_COLUMNS))


def kpi_figures(rows: DataFrame, groups: list[str] | None = None) -> DataFrame:
    """Headline figures over ``rows``, per group or as one row overall.

    One scan: rows are first counted per (group, composite score) with
    map-side partial aggregation, then folded per group; the top-performer
    count is the row count of the largest score, taken with ``max(struct)``.
    """
    groups = groups or []
    cat = F.col("score_category")
    per_score = rows.groupBy(*groups, "composite_score").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(~cat.eqNullSafe(DATA_NOT_AVAILABLE)).alias("rated"),
        F.count_if(cat == BELOW).alias("below"),
        F.count_if(cat == ABOVE).alias("above"))
    score = F.col("composite_score")
    per_group = per_score.groupBy(*groups).agg(
        F.sum("n").alias("schools"),
        (F.sum(score * F.col("n")) / F.sum(F.when(score.isNotNull(), F.col("n")))).alias("mean"),
        F.max(F.when(score.isNotNull(), F.struct(score.alias("s"), F.col("n").alias("n")))).alias("top"),
        F.sum("rated").alias("rated"), F.sum("below").alias("below"),
        F.sum("above").alias("above"))
    return figures_from_totals(per_group.withColumn("top", F.col("top.n")), groups)


def figures_from_totals(per_group: DataFrame, groups: list[str]) -> DataFrame:
    """Headline figures from each group's schools, mean, top performers, rated, below and above."""
    rated = F.coalesce(F.col("rated"), F.lit(0)).cast("long")

    def share(c):
        return F.coalesce(F.try_divide(F.col(c) * 100.0, rated), F.lit(0.0)).cast("double")

    return per_group.select(
        *groups,
        F.coalesce(F.col("schools"), F.lit(0)).cast("long").alias("schools"),
        F.bround(F.col("mean"), 0).alias("average_composite"),
        F.coalesce(F.col("top"), F.lit(0)).cast("long").alias("top_performers"),
        rated.alias("rated_count"),
        F.coalesce(F.col("below"), F.lit(0)).cast("long").alias("needing_attention"),
        share("below").alias("needing_attention_pct"),
        F.coalesce(F.col("above"), F.lit(0)).cast("long").alias("above_average"),
        share("above").alias("above_average_pct"))


class Dashboard:
    """Cached located rows plus every dashboard figure as a DataFrame."""

    def __init__(self, schools: DataFrame, cache: bool = True):
        self.base = located_schools(schools)
        if cache:
            self.base = self.base.cache()

    def filtered(self, filters: Filters = Filters()) -> DataFrame:
        return self.base.where(filters.predicate())

    def kpis(self, filters: Filters = Filters()) -> DataFrame:
        return kpi_figures(self.filtered(filters)).select(*KPI_COLUMNS)

    def map_points(self, filters: Filters = Filters()) -> DataFrame:
        return self.filtered(filters).select(
            "latitude", "longitude", "score_category",
            F.coalesce(F.col("composite_score"), F.lit(0.7)).alias("visual_size"),
            "school_name", "address", "composite_score", "academic_progress", "test_scores",
            "school_types", category_color().alias("color"))

    def school_table(self, filters: Filters = Filters()) -> DataFrame:
        return self.filtered(filters).select(*TABLE_COLUMNS)

    def category_counts(self, filters: Filters = Filters()) -> DataFrame:
        return (self.filtered(filters).where(F.col("score_category").isNotNull())
                .groupBy("score_category").agg(F.count(F.lit(1)).alias("count"))
                .orderBy(F.col("count").desc(), "score_category"))

    def city_options(self) -> DataFrame:
        cities = self.base.where(F.col("city").isNotNull()).select("city").distinct()
        return global_rank(cities, "city", "position", descending=False).select("city", "position")

    def city_kpis(self) -> DataFrame:
        return kpi_figures(self.base.where(F.col("city").isNotNull()), ["city"])

    def grade_level_kpis(self) -> DataFrame:
        return self._per_flag(GRADE_CHOICES, "grade_level")

    def sector_kpis(self) -> DataFrame:
        return self._per_flag(SECTOR_CHOICES, "sector")

    def _per_flag(self, choices: dict[str, str], label: str) -> DataFrame:
        """Each row counts once in every level whose flag it has; empty levels give zeros."""
        spark = self.base.sparkSession
        pairs = F.array(*[F.struct(F.lit(k).alias("label"), F.col(v).alias("on"))
                          for k, v in choices.items()])
        rows = (self.base.select("composite_score", "score_category",
                                 F.explode(pairs).alias("p"))
                .where(F.col("p.on")).select(F.col("p.label").alias(label), "composite_score",
                                             "score_category"))
        figures = kpi_figures(rows, [label])
        levels = spark.createDataFrame([(k,) for k in choices], f"{label} string")
        zeros = {"schools": 0, "top_performers": 0, "rated_count": 0, "needing_attention": 0,
                 "needing_attention_pct": 0.0, "above_average": 0, "above_average_pct": 0.0}
        return (levels.join(figures, label, "left").fillna(zeros)
                .select(label, "schools", *KPI_COLUMNS))


def top_schools_by_city(schools: DataFrame, k: int = 10) -> DataFrame:
    """Each city's highest composite scores, ties at the boundary kept."""
    candidates = (located_schools(schools)
                  .where(F.col("city").isNotNull() & F.col("composite_score").isNotNull())
                  .select("city", "school_name", "address", "composite_score").distinct())
    ranked = rank_within(candidates, ["city"], "composite_score", "rank", descending=True)
    return ranked.where(F.col("rank") <= k).select("city", "school_name", "address",
                                                   "composite_score", "rank")


def composite_percentile_by_city(schools: DataFrame) -> DataFrame:
    """Percent rank of every distinct school entry within its city."""
    candidates = (schools.where(F.col("city").isNotNull() & F.col("composite_score").isNotNull())
                  .select("city", "school_name", "address", "composite_score").distinct())
    ranked = rank_within(candidates, ["city"], "composite_score", "rank", descending=False)
    sizes = candidates.groupBy("city").agg(F.count(F.lit(1)).alias("n"))
    return ranked.join(sizes, "city").select(
        "city", "school_name", "address", "composite_score", "rank",
        F.when(F.col("n") == 1, F.lit(0.0))
        .otherwise((F.col("rank") - 1) / (F.col("n") - 1)).alias("percent_rank"))


# Jobs over a folder of tables --------------------------------------------------

def dashboard_for(spark: SparkSession, tables: str) -> Dashboard:
    """The dashboard over the table as it is now; each figure reads only its own columns."""
    return Dashboard(read_table(spark, tables, "staged_schools"), cache=False)


def filtered_schools_job(spark: SparkSession, tables: str, filters: Filters = Filters()) -> DataFrame:
    return dashboard_for(spark, tables).filtered(filters)


def dashboard_kpis_job(spark: SparkSession, tables: str, filters: Filters = Filters()) -> DataFrame:
    """The headline figures over cached rows; files that changed since are read again."""
    spark.catalog.refreshByPath(f"{tables}/staged_schools.parquet")
    return Dashboard(read_table(spark, tables, "staged_schools")).kpis(filters)


def dashboard_map_points_job(spark: SparkSession, tables: str, filters: Filters = Filters()) -> DataFrame:
    return dashboard_for(spark, tables).map_points(filters)


def dashboard_school_table_job(spark: SparkSession, tables: str, filters: Filters = Filters()) -> DataFrame:
    return dashboard_for(spark, tables).school_table(filters)


def category_counts_job(spark: SparkSession, tables: str, filters: Filters = Filters()) -> DataFrame:
    return dashboard_for(spark, tables).category_counts(filters)


def city_options_job(spark: SparkSession, tables: str) -> DataFrame:
    return dashboard_for(spark, tables).city_options()


def city_kpis_job(spark: SparkSession, tables: str) -> DataFrame:
    return dashboard_for(spark, tables).city_kpis()


def grade_level_kpis_job(spark: SparkSession, tables: str) -> DataFrame:
    return dashboard_for(spark, tables).grade_level_kpis()


def sector_kpis_job(spark: SparkSession, tables: str) -> DataFrame:
    return dashboard_for(spark, tables).sector_kpis()


def top_schools_by_city_job(spark: SparkSession, tables: str, k: int = 10) -> DataFrame:
    return top_schools_by_city(read_table(spark, tables, "staged_schools"), k)


def composite_percentile_by_city_job(spark: SparkSession, tables: str) -> DataFrame:
    return composite_percentile_by_city(read_table(spark, tables, "staged_schools"))


# DuckDB statements that state what the dashboard returns ----------------------

LOCATED_SQL = """
SELECT school_name, address, gso_rating, academic_progress, test_scores, equity_scores,
       school_types, star_rating, review_link, school_link, city,
       coalesce(is_prek, true) AS is_prek, coalesce(is_elementary, true) AS is_elementary,
       coalesce(is_middle, true) AS is_middle, coalesce(is_high, true) AS is_high,
       normalized_test_scores, normalized_academic_progress, normalized_equity_scores,
       composite_score, score_category, coordinates, latitude, longitude,
       coalesce(is_private, true) AS is_private,
       coalesce(is_public_district, true) AS is_public_district,
       coalesce(is_public_charter, true) AS is_public_charter
FROM staged_schools WHERE latitude IS NOT NULL AND longitude IS NOT NULL
"""

FILTERED_SCHOOLS_SQL = LOCATED_SQL


def _kpi_sql(source: str, group: str | None) -> str:
    g = f"{group}, " if group else ""
    gb = f"GROUP BY {group}" if group else ""
    return f"""
WITH r AS ({source}),
m AS (SELECT {g}max(composite_score) AS mx FROM r {gb})
SELECT {g}count(*)::BIGINT AS schools,
       round_even(avg(composite_score), 0) AS average_composite,
       count(*) FILTER (WHERE composite_score = (SELECT mx FROM m {"WHERE m." + group + " = r." + group if group else ""}))::BIGINT AS top_performers,
       count(*) FILTER (WHERE score_category IS DISTINCT FROM 'Data Not Available')::BIGINT AS rated_count,
       count(*) FILTER (WHERE score_category = 'Below Average')::BIGINT AS needing_attention,
       coalesce(100.0 * count(*) FILTER (WHERE score_category = 'Below Average')
         / nullif(count(*) FILTER (WHERE score_category IS DISTINCT FROM 'Data Not Available'), 0), 0)::DOUBLE AS needing_attention_pct,
       count(*) FILTER (WHERE score_category = 'Above Average')::BIGINT AS above_average,
       coalesce(100.0 * count(*) FILTER (WHERE score_category = 'Above Average')
         / nullif(count(*) FILTER (WHERE score_category IS DISTINCT FROM 'Data Not Available'), 0), 0)::DOUBLE AS above_average_pct
FROM r {gb}
"""


DASHBOARD_KPIS_SQL = f"""
SELECT average_composite, top_performers, rated_count, needing_attention,
       needing_attention_pct, above_average, above_average_pct
FROM ({_kpi_sql(LOCATED_SQL, None)})
"""

CITY_KPIS_SQL = _kpi_sql(f"SELECT * FROM ({LOCATED_SQL}) WHERE city IS NOT NULL", "city")

DASHBOARD_MAP_POINTS_SQL = f"""
SELECT latitude, longitude, score_category, coalesce(composite_score, 0.7) AS visual_size,
       school_name, address, composite_score, academic_progress, test_scores, school_types,
       CASE score_category WHEN 'Below Average' THEN 'crimson' WHEN 'Average' THEN 'orange'
            WHEN 'Above Average' THEN 'lightskyblue' WHEN 'Data Not Available' THEN 'grey'
       END AS color
FROM ({LOCATED_SQL})
"""

DASHBOARD_SCHOOL_TABLE_SQL = f"""
SELECT school_name, city, address, academic_progress, test_scores, star_rating,
       score_category, composite_score, latitude, longitude
FROM ({LOCATED_SQL})
"""

CATEGORY_COUNTS_SQL = f"""
SELECT score_category, count(*)::BIGINT AS count FROM ({LOCATED_SQL})
WHERE score_category IS NOT NULL GROUP BY score_category
"""

CITY_OPTIONS_SQL = f"""
SELECT city, row_number() OVER (ORDER BY city)::INTEGER AS position
FROM (SELECT DISTINCT city FROM ({LOCATED_SQL}) WHERE city IS NOT NULL)
"""


def _flag_kpi_sql(choices: dict[str, str], label: str) -> str:
    unions = " UNION ALL ".join(
        f"SELECT '{k}' AS {label}, composite_score, score_category FROM ({LOCATED_SQL}) WHERE {v}"
        for k, v in choices.items())
    levels = " UNION ALL ".join(f"SELECT '{k}' AS {label}" for k in choices)
    return f"""
WITH f AS ({_kpi_sql(unions, label)})
SELECT l.{label}, coalesce(schools, 0)::BIGINT AS schools, average_composite,
       coalesce(top_performers, 0)::BIGINT AS top_performers,
       coalesce(rated_count, 0)::BIGINT AS rated_count,
       coalesce(needing_attention, 0)::BIGINT AS needing_attention,
       coalesce(needing_attention_pct, 0)::DOUBLE AS needing_attention_pct,
       coalesce(above_average, 0)::BIGINT AS above_average,
       coalesce(above_average_pct, 0)::DOUBLE AS above_average_pct
FROM ({levels}) l LEFT JOIN f ON l.{label} = f.{label}
"""


GRADE_LEVEL_KPIS_SQL = _flag_kpi_sql(GRADE_CHOICES, "grade_level")
SECTOR_KPIS_SQL = _flag_kpi_sql(SECTOR_CHOICES, "sector")

TOP_SCHOOLS_BY_CITY_SQL = f"""
SELECT city, school_name, address, composite_score, rnk::INTEGER AS rank FROM (
  SELECT *, rank() OVER (PARTITION BY city ORDER BY composite_score DESC) AS rnk FROM (
    SELECT DISTINCT city, school_name, address, composite_score FROM ({LOCATED_SQL})
    WHERE city IS NOT NULL AND composite_score IS NOT NULL))
WHERE rnk <= 10
"""

COMPOSITE_PERCENTILE_BY_CITY_SQL = """
SELECT city, school_name, address, composite_score,
       rank() OVER (PARTITION BY city ORDER BY composite_score)::INTEGER AS rank,
       CASE WHEN count(*) OVER (PARTITION BY city) = 1 THEN 0.0
            ELSE (rank() OVER (PARTITION BY city ORDER BY composite_score) - 1)::DOUBLE
                 / (count(*) OVER (PARTITION BY city) - 1) END AS percent_rank
FROM (SELECT DISTINCT city, school_name, address, composite_score FROM staged_schools
      WHERE city IS NOT NULL AND composite_score IS NOT NULL)
"""
