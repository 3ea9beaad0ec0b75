from pyspark.sql import functions as F

from schoolscope.operators import dashboard as d
from tests.conftest import assert_same_rows, duck, tables_dir

CASES = [
    (d.filtered_schools_job, d.FILTERED_SCHOOLS_SQL),
    (d.dashboard_kpis_job, d.DASHBOARD_KPIS_SQL),
    (d.dashboard_map_points_job, d.DASHBOARD_MAP_POINTS_SQL),
    (d.dashboard_school_table_job, d.DASHBOARD_SCHOOL_TABLE_SQL),
    (d.category_counts_job, d.CATEGORY_COUNTS_SQL),
    (d.city_options_job, d.CITY_OPTIONS_SQL),
    (d.city_kpis_job, d.CITY_KPIS_SQL),
    (d.grade_level_kpis_job, d.GRADE_LEVEL_KPIS_SQL),
    (d.sector_kpis_job, d.SECTOR_KPIS_SQL),
    (d.top_schools_by_city_job, d.TOP_SCHOOLS_BY_CITY_SQL),
    (d.composite_percentile_by_city_job, d.COMPOSITE_PERCENTILE_BY_CITY_SQL),
]


def test_dashboard_matches_sql(spark):
    for folder in ("sf0.01", "odd"):
        for job, sql in CASES:
            assert_same_rows(job(spark, tables_dir(folder)), duck(sql, tables_dir(folder)))


def _five_schools(spark):
    rows = [("Oak", "X", 8.0, "Above Average", (False, True, False, False)),
            ("École", "X", 8.0, "Above Average", (False, False, False, True)),
            ("Pine", "Y", 3.0, "Below Average", (False, False, True, False)),
            ("Elm", "Y", 7.0, None, (False, False, False, True)),
            ("Ash", "Y", None, "Data Not Available", (True, False, False, False))]
    data = [(n, c, s, cat, 1.0, 2.0, *flags, False, True, False) for n, c, s, cat, flags in rows]
    df = spark.createDataFrame(data, "school_name string, city string, composite_score double,"
                               " score_category string, latitude double, longitude double,"
                               " is_prek boolean, is_elementary boolean, is_middle boolean,"
                               " is_high boolean, is_private boolean, is_public_district boolean,"
                               " is_public_charter boolean")
    for c in d.STAGED_SCHOOL_COLUMNS:
        if c not in df.columns:
            df = df.withColumn(c, F.lit(None).cast("string" if c != "school_types" else "array<string>"))
    return d.Dashboard(df, cache=False)


def test_filters_and_kpis_small_cases(spark):
    dash = _five_schools(spark)
    k = dash.kpis().first()
    assert (k.average_composite, k.top_performers, k.rated_count, k.needing_attention,
            k.above_average) == (6.0, 2, 4, 1, 2)
    assert k.needing_attention_pct == 25.0 and k.above_average_pct == 50.0
    k = dash.kpis(d.Filters(cities=("Y",))).first()
    assert (k.average_composite, k.top_performers, k.rated_count, k.needing_attention) == (5.0, 1, 2, 1)
    k = dash.kpis(d.Filters(cities=())).first()
    assert k.average_composite is None and k.top_performers == 0 and k.rated_count == 0
    assert dash.filtered(d.Filters(grades=())).count() == 5
    names = {r.school_name for r in dash.filtered(d.Filters(grades=("Middle", "High"))).collect()}
    assert names == {"École", "Pine", "Elm"}
    assert dash.filtered(d.Filters(include_unrated=False)).count() == 4
    assert [r.school_name for r in dash.filtered(d.Filters(search="^éc")).collect()] == ["École"]
