import pandas as pd
import pytest

from schoolscope.operators import positions as p
from schoolscope.schemas import STAGED_SCHOOL_COLUMNS
from schoolscope.sources.tables import read_table
from tests.conftest import assert_same_rows, duck, tables_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_jobs_match_sql(spark, folder):
    tables = tables_dir(folder)
    assert_same_rows(p.fill_missing_positions_job(spark, tables), duck(p.FILL_MISSING_POSITIONS_SQL, tables))
    # Means may differ in their last bits, so they are compared with a tolerance.
    found, expected = (t.sort_values(["zoom", "x", "y"], ignore_index=True).astype(float)
                       for t in (p.map_tiles_job(spark, tables).toPandas(), duck(p.MAP_TILES_SQL, tables)))
    pd.testing.assert_frame_equal(found, expected, rtol=1e-12)


def test_filling_again_moves_no_school(spark):
    schools = read_table(spark, tables_dir("odd"), "staged_schools", STAGED_SCHOOL_COLUMNS)
    gazetteer = read_table(spark, tables_dir("odd"), "gazetteer")
    once = p.fill_missing_positions(schools, gazetteer).drop("position_source")
    again = p.fill_missing_positions(once, gazetteer).drop("position_source")
    assert_same_rows(again, once.toPandas())


def test_every_zoom_holds_all_points(spark):
    rows = [(0.0, 0.0, 1.0, "Average"), (0.0, 0.0, None, None), (-85.0, -180.0, 3.0, "Other"),
            (86.0, 0.0, 9.0, "Average"), (None, 1.0, 9.0, "Average"), (1.0, 180.0, 9.0, "Average")]
    df = spark.createDataFrame(rows, "latitude double, longitude double, composite_score double, score_category string")
    found = p.map_tiles(df, 0, 2).collect()
    assert {z: sum(r.points for r in found if r.zoom == z) for z in range(3)} == {0: 3, 1: 3, 2: 3}
    centre = next(r for r in found if r.zoom == 2 and r.x == 2)
    assert (centre.y, centre.points, centre.average_composite, centre.average) == (2, 2, 1.0, 1)
