import hashlib
import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from schoolscope.llm import repeats


def slow_runs(words, least=12):
    """Every stretch with its smallest period, by comparing all words p apart."""
    found = {}
    for p in range(1, len(words) // 2 + 1):
        start = 0
        for i in range(len(words) - p + 1):
            if i == len(words) - p or words[i] != words[i + p]:
                if i - start >= p and i - start + p >= least:
                    found.setdefault((start, i + p - start), p)
                start = i + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def slow_collapse(words, runs):
    gone = {i for s, n, p in runs for i in range(s + p, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def runs_of(texts, least=12):
    first = np.cumsum([0, *map(len, texts)])
    hashes = np.array([w for t in texts for w in t], np.uint64)
    rows = repeats.find_runs(hashes, first, least).tolist()
    return [[tuple(r[1:]) for r in rows if r[0] == k] for k in range(len(texts))]


@settings(max_examples=150, deadline=None)
@given(st.lists(st.lists(st.integers(0, 1), max_size=70), max_size=4), st.sampled_from([2, 12]))
def test_runs_equal_plain_search(texts, least):
    assert runs_of(texts, least) == [slow_runs(t, least) for t in texts]


def test_long_repetitions(monkeypatch):
    monkeypatch.setattr(repeats, "BLOCK_POINTS", 1000)
    rng = random.Random(5)
    texts = [[7] * 500]
    for period in [1, 3, 31, 62, 100, 170]:
        unit = [rng.randrange(4) for _ in range(period)]
        texts.append([rng.randrange(50) for _ in range(90)] + (unit * 400)[:rng.randrange(2 * period, 700)] + unit[:5] + [9] * 13)
    texts.append(texts[-1])
    assert runs_of(texts) == [slow_runs(t) for t in texts]


def test_report(spark, documents):
    say = "over and over again "
    texts = [None, "", " \n", "no run here", say * 5, "Start " + say * 4 + "stop\n\nstop", "x " * 12, "x " * 11, "Ab ab " * 6]
    found = {r["doc_id"]: r for r in repeats.repeat_report(documents(texts)).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        words = (text or "").split()
        runs, row = slow_runs(words), found[i]
        best = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=(None, None, None))
        assert (row["n_runs"], row["start"], row["length"], row["period"]) == (len(runs), *best)
        assert row["exponent_milli"] == (1000 * best[1] // best[2] if runs else None)
        assert row["runs_sha256"] == hashlib.sha256("".join(f"{s},{n},{p}\n" for s, n, p in runs).encode()).hexdigest()
        assert row["collapsed_sha256"] == hashlib.sha256(slow_collapse(words, runs).encode()).hexdigest()
    assert repeats.repeat_report(documents([])).count() == 0


def test_other_columns_stay(spark):
    docs = spark.createDataFrame([("a b " * 8, 1)], "text string, longest int")
    row = repeats.collapse_repeats(docs).first()
    assert (row["longest"], row["n_words"], row["collapsed"]) == (1, 16, "a b") and tuple(row["runs"][0]) == (0, 16, 2)
