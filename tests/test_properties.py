"""Properties of the shared operators on random data with NULLs, ties and a hot key."""

import random

from pyspark.sql import functions as F
from schoolscope.operators.ranking import dense_number, global_rank, rank_within


def _random_rows(seed, n=400):
    rnd = random.Random(seed)
    rows = []
    for _ in range(n):
        hot = rnd.random() < 0.35  # one key holds about a third of the rows
        rows.append(("hot" if hot else rnd.choice(["a", "b", "c", None]),
                     rnd.choice([1.0, 2.0, 2.0, 3.5, None]), rnd.randint(0, 3)))
    return rows


def test_dense_number_is_a_total_order(spark):
    for seed in range(3):
        rows = _random_rows(seed)
        df = spark.createDataFrame(rows, "k string, v double, w int")
        order = [F.col("k").asc_nulls_first(), F.col("v").asc_nulls_first(), F.col("w").asc()]
        got = dense_number(df, order, "id", partitions=5).collect()
        assert sorted(r.id for r in got) == list(range(1, len(rows) + 1))

        def key(r):
            return (r.k is not None, r.k or "", r.v is not None, r.v or 0.0, r.w)
        by_id = sorted(got, key=lambda r: r.id)
        assert all(key(a) <= key(b) for a, b in zip(by_id, by_id[1:]))


def test_ranks_equal_brute_force(spark):
    rows = [r for r in _random_rows(7) if r[1] is not None]
    df = spark.createDataFrame(rows, "k string, v double, w int")
    within = {}
    for r in rank_within(df, ["k"], "v", "rank").collect():
        within.setdefault((r.k, r.v), set()).add(r.rank)
    for (k, v), ranks in within.items():
        assert ranks == {1 + sum(1 for x in rows if x[0] == k and x[1] > v)}
    for r in global_rank(df, "v", "rank", partitions=4).collect():
        assert r.rank == 1 + sum(1 for x in rows if x[1] > r.v)
