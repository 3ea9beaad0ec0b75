"""Estimates on schools kept out of training, and the stored model."""

from statistics import median

import pytest
from pyspark.ml import PipelineModel

from schoolscope.operators import rating_estimate as e
from schoolscope.session import work_path
from schoolscope.sources.tables import read_table
from tests.conftest import tables_dir


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_held_out_error(spark, folder):
    rows = e.estimate_missing_ratings_job(spark, tables_dir(folder)).collect()
    assert len({r.school_id for r in rows}) == len(rows) and all(1 <= r.estimated_rating <= 10 for r in rows)
    rated = [r for r in rows if r.gso_rating is not None]
    middle = median(r.gso_rating for r in rated if r.school_id[0] in e.TRAINING)
    held = [r for r in rated if r.school_id[0] not in e.TRAINING]
    errors = [sum(abs(x - r.gso_rating) for r, x in zip(held, answers)) / len(held)
              for answers in ([r.estimated_rating for r in held], [middle] * len(held))]
    assert len(held) < 100 or errors[0] <= 1.05 * errors[1]
    stored = PipelineModel.load(work_path(spark, "models", "school_ratings"))
    schools, reviews = (read_table(spark, tables_dir(folder), f"staged_{n}") for n in ("schools", "reviews"))
    again = stored.transform(e.rated_schools(schools, reviews)).select("school_id", "estimated_rating").collect()
    assert {r.school_id: r.estimated_rating for r in rows} == pytest.approx(dict(map(tuple, again)))


def test_no_rated_schools(spark):
    schools, reviews = (read_table(spark, tables_dir("odd"), f"staged_{n}") for n in ("schools", "reviews"))
    found = e.estimate_missing_ratings(schools.where("gso_rating IS NULL"), reviews).collect()
    assert found and {r.estimated_rating for r in found} == {e.MIDDLE}
    assert e.estimate_missing_ratings(schools.limit(0), reviews).collect() == []
