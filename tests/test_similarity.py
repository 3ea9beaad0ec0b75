import re
from itertools import combinations

import duckdb

from schoolscope.operators import similarity
from tests.conftest import tables_dir


def _shingles(text):
    tokens = re.findall(r"[^\W\d_]+", text.lower())
    return {" ".join(tokens[i:i + 3]) for i in range(len(tokens) - 2)}


def _true_pairs(folder):
    texts = [t for (t,) in duckdb.connect().execute(
        f"SELECT DISTINCT review FROM '{folder}/staged_reviews.parquet' WHERE review IS NOT NULL").fetchall()]
    sh = {t: _shingles(t) for t in texts}
    sh = {t: s for t, s in sh.items() if s}
    by_shingle = {}
    for t, s in sh.items():
        for x in s:
            by_shingle.setdefault(x, []).append(t)
    pairs = {}
    for a, b in combinations(sorted(sh), 2):
        sa, sb = sh[a], sh[b]
        if min(len(sa), len(sb)) < 0.8 * max(len(sa), len(sb)):
            continue
        j = len(sa & sb) / len(sa | sb)
        if j >= 0.8:
            pairs[(a, b)] = j
    return pairs


def test_reported_pairs_are_true_and_recall_is_high(spark):
    for folder in ("sf0.01", "odd"):
        truth = _true_pairs(tables_dir(folder))
        got = {(r.review_a, r.review_b): r.jaccard
               for r in similarity.near_duplicate_reviews_job(spark, tables_dir(folder)).collect()}
        assert all(k in truth and abs(truth[k] - v) < 1e-9 for k, v in got.items())
        assert len(truth) == 0 or len(set(got) & set(truth)) >= 0.95 * len(truth)


def test_small_near_copies(spark):
    # Made-up review texts for the test: an edited re-post and an unrelated text.
    base = "the teachers are kind and the staff is helpful and the library is clean every day"
    texts = spark.createDataFrame([(base,), (base + "!",), (base + " indeed",),
                                   ("completely different words about a busy parking lot",)], "text string")
    got = {(r.review_a, r.review_b) for r in similarity.near_duplicate_pairs(texts).collect()}
    assert (base, base + "!") in got and (base, base + " indeed") in got
    assert all("parking" not in a and "parking" not in b for a, b in got)
