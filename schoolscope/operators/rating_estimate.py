"""Estimated site ratings for schools that have none.

A random forest predicts the rating from the school's other figures and its
reviews.  Forests overfit where these say little, so the estimate lies between
the median rating and the forest's answer, as far from the median as pays off
on schools kept aside.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from schoolscope.functions import school_id
from schoolscope.schemas import GRADE_FLAGS, SECTOR_FLAGS
from schoolscope.session import computed_once, work_path
from schoolscope.sources.tables import read_table

FIGURES = ["academic_progress", "test_scores", "equity_scores", "star_rating"]
FEATURES = [*FIGURES, *GRADE_FLAGS, *SECTOR_FLAGS, "polarity", "reviews"]
#: First digits of the ids of schools to train on, and of those among them that choose the trust in the forest.
TRAINING, TUNING = "0123456789ab", "9ab"
TRUST = (0.0, 0.25, 0.5, 0.75, 1.0)
#: The answer where no school at all is rated.
MIDDLE = 5.5


def rated_schools(schools: DataFrame, reviews: DataFrame) -> DataFrame:
    """One row per school id: its greatest valid ``gso_rating`` and the features, missing ones as -1."""
    rating = F.max(F.when(F.col("gso_rating").between(1, 10), F.col("gso_rating"))).alias("gso_rating")
    facts = [F.max(c).cast("double").alias(c) for c in [*FIGURES, *GRADE_FLAGS, *SECTOR_FLAGS]]
    own = schools.where(school_id().isNotNull()).groupBy(school_id().alias("school_id")).agg(rating, *facts)
    told = (reviews.where(school_id().isNotNull()).groupBy(school_id().alias("school_id"))
            .agg(F.avg("polarity").alias("polarity"), F.count(F.lit(1)).cast("double").alias("reviews")))
    joined = own.join(told, "school_id", "left").withColumn("reviews", F.coalesce("reviews", F.lit(0.0)))
    return joined.select("school_id", "gso_rating", *[F.coalesce(F.nanvl(c, F.lit(None)), F.lit(-1.0)).alias(c) for c in FEATURES])


def _begins(digits: str) -> Column:
    return F.substring("school_id", 1, 1).isin(*digits)


def _estimate(median: float, trust: float) -> str:
    return f"greatest(1D, least(10D, {median}D + {trust}D * (prediction - {median}D)))"


def train_ratings(rated: DataFrame, model_path: str | None = None) -> PipelineModel:
    """Fit on the rated training schools only and store the model when a path is given."""
    training = computed_once(rated.where(F.col("gso_rating").isNotNull() & _begins(TRAINING)))
    stages = [VectorAssembler(inputCols=FEATURES, outputCol="features"),
              RandomForestRegressor(labelCol="gso_rating", numTrees=50, maxDepth=6, minInstancesPerNode=5, seed=1)]
    median = training.agg(F.median("gso_rating")).first()[0]
    fitting, tuning = training.where(~_begins(TUNING)), training.where(_begins(TUNING))
    if fitting.isEmpty() or tuning.isEmpty():
        last = SQLTransformer(statement=f"SELECT *, {MIDDLE if median is None else median}D AS estimated_rating FROM __THIS__")
        model = Pipeline(stages=[last]).fit(training)
    else:
        errors = [F.avg(F.abs(F.expr(_estimate(median, t)) - F.col("gso_rating"))) for t in TRUST]
        found = Pipeline(stages=stages).fit(fitting).transform(tuning).agg(*errors).first()
        trust = min(zip(found, TRUST))[1]
        last = SQLTransformer(statement=f"SELECT *, {_estimate(median, trust)} AS estimated_rating FROM __THIS__")
        model = Pipeline(stages=[*stages, last]).fit(training)
    if model_path:
        model.write().overwrite().save(model_path)
    return model


def estimate_missing_ratings(schools: DataFrame, reviews: DataFrame, model_path: str | None = None) -> DataFrame:
    """Every school id with its rating, if it has one, and the estimate, which never uses that rating."""
    rated = computed_once(rated_schools(schools, reviews))
    return train_ratings(rated, model_path).transform(rated).select("school_id", "gso_rating", "estimated_rating")


def estimate_missing_ratings_job(spark: SparkSession, tables: str) -> DataFrame:
    """Estimated ratings of all staged schools; the model is stored for reuse."""
    return estimate_missing_ratings(read_table(spark, tables, "staged_schools"), read_table(spark, tables, "staged_reviews"),
                                    work_path(spark, "models", "school_ratings"))
