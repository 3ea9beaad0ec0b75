import numpy as np

from schoolscope.llm import vector_search

SCHEMA = "vec_id long, embedding array<float>, label int"


def slow_search(rows, every=50, top=5):
    rows = [(i, [int(np.floor(np.float64(np.float32(x)) * 256)) for x in v]) for i, v, _ in rows
            if i is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)]
    out = set()
    for q, a in {i: v for i, v in rows if i % every == 0}.items():
        scored = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in rows if i != q)[:top]
        out |= {(q, k + 1, i, -s) for k, (s, i) in enumerate(scored)}
    return out


def found(spark, rows):
    return [tuple(r) for r in vector_search.embedding_search(spark.createDataFrame(rows, SCHEMA)).collect()]


def test_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "CANDIDATES", 70)
    monkeypatch.setattr(vector_search, "QUERIES", 3)
    rng = np.random.default_rng(4)
    rows = [(int(i), (rng.normal(size=20) * rng.choice([0.1, 1, 3])).tolist(), 0) for i in range(0, 700)]
    rows += [(i + 1000, rows[i][1], 0) for i in range(0, 200)] + [rows[3], rows[3]]
    rows += [(2000, None, 0), (2050, [1.0, None], 0), (2100, [float("nan")] * 20, 0), (None, [1.0] * 20, 0),
             (2150, [float("inf")] * 20, 0), (2200, [2.0, -1.0], 0), (2201, [], 0), (2250, [], 0)]
    got = found(spark, rows)
    assert len(got) == len(set(got))
    assert set(got) == slow_search(rows)


def test_few_rows_and_large_components(spark):
    assert found(spark, []) == []
    assert found(spark, [(50, [1.0], 0)]) == []
    rows = [(50, [1e6] * 3, 0), (51, [2e6] * 3, 0), (52, [-1e6, 1e6, 1.0], 0)]
    assert set(found(spark, rows)) == slow_search(rows)
