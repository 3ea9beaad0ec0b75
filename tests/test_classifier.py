import hashlib
from collections import defaultdict

import duckdb
from pyspark.ml import PipelineModel

from schoolscope.operators import classifier
from tests.conftest import tables_dir


def test_held_out_accuracy_and_stored_model(spark, tmp_path):
    folder = tables_dir("sf0.1")
    path = str(tmp_path / "model")
    got = {r.review_text: (r.sentiment, r.confidence)
           for r in classifier.sentiment_classifier_job(spark, folder, path).collect()}
    raw = {t for (t,) in duckdb.connect().execute(
        f"SELECT DISTINCT review_text FROM '{folder}/raw_reviews.parquet'").fetchall()}
    assert set(got) == raw
    assert all(s in classifier.LABELS and 0 <= c <= 1 for s, c in got.values())
    labels = defaultdict(set)
    for text, label in duckdb.connect().execute(
            f"SELECT review, sentiment FROM '{folder}/staged_reviews.parquet' "
            "WHERE review IS NOT NULL AND sentiment IN ('Positive', 'Neutral', 'Negative')").fetchall():
        labels[text].add(label)
    held = [t for t, ls in labels.items() if len(ls) == 1 and t in got
            and hashlib.md5(t.encode("utf-8")).hexdigest()[0] in "cdef"]
    assert len(held) > 50
    right = sum(got[t][0] == next(iter(labels[t])) for t in held)
    assert right / len(held) >= 0.8
    assert PipelineModel.load(path).stages[-1].numClasses == 3
