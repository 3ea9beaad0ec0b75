"""Review sentiment learned from the scored stage.

A Spark ML pipeline (letter-run tokens, hashed term counts, multinomial
logistic regression) is trained on staged reviews whose text hashes into
the training share, stored for reuse, and applied to every distinct raw
review text.  Term counts suit the task: the stage's labels follow the sign
of summed word polarities, which is linear in the counts.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, RegexTokenizer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from schoolscope.session import spread, spread_by, work_path
from schoolscope.sources.tables import read_table

LABELS = ["Positive", "Neutral", "Negative"]
TRAIN_PREFIXES = "0123456789ab"


def in_training_share(text: Column) -> Column:
    """The text's MD5 hex starts with 0 to b (the rest, c to f, is held out)."""
    return F.substring(F.md5(text), 1, 1).isin(*TRAIN_PREFIXES)


def training_rows(staged: DataFrame) -> DataFrame:
    return (staged.where(F.col("review").isNotNull() & F.col("sentiment").isin(*LABELS)
                         & in_training_share(F.col("review")))
            .select(F.col("review").alias("text"), F.col("sentiment").alias("label_text")))


def sentiment_pipeline(features: int = 1 << 18, max_iter: int = 100) -> Pipeline:
    return Pipeline(stages=[
        StringIndexer(inputCol="label_text", outputCol="label", stringOrderType="alphabetAsc"),
        RegexTokenizer(inputCol="text", outputCol="tokens", pattern=r"\p{L}+", gaps=False,
                       toLowercase=True),
        HashingTF(inputCol="tokens", outputCol="features", numFeatures=features),
        LogisticRegression(family="multinomial", maxIter=max_iter, regParam=1e-4),
    ])


def train_sentiment(staged: DataFrame, model_path: str | None = None) -> PipelineModel:
    """Fit on the training share only and store the model when a path is given."""
    model = sentiment_pipeline().fit(spread(training_rows(staged)))
    if model_path:
        model.write().overwrite().save(model_path)
    return model


def label_texts(model: PipelineModel, texts: DataFrame) -> DataFrame:
    """Predicted label and its probability for each ``text``."""
    labels = model.stages[0].labels
    scored = model.transform(texts.withColumn("label_text", F.lit(labels[0])))
    probs = vector_to_array("probability")
    names = F.array(*[F.lit(x) for x in labels])
    return scored.select("text", F.element_at(names, F.col("prediction").cast("int") + 1).alias("sentiment"),
                         F.array_max(probs).alias("confidence"))


def classify_raw_reviews(staged: DataFrame, raw: DataFrame, model_path: str | None = None) -> DataFrame:
    model = train_sentiment(staged, model_path)
    texts = spread_by(raw.select(F.col("review_text").alias("text")), "text").distinct()
    return label_texts(model, texts).withColumnRenamed("text", "review_text")


def sentiment_classifier_job(spark: SparkSession, tables: str, model_path: str | None = None) -> DataFrame:
    path = model_path or work_path(spark, "models", "review_sentiment")
    return classify_raw_reviews(read_table(spark, tables, "staged_reviews"),
                                read_table(spark, tables, "raw_reviews"), path)
