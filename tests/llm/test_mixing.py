from collections import defaultdict

import pytest

from schoolscope.llm import mixing


def slow_targets(sizes, weights, total, most=2):
    """Share by weight, cap, and share the excess again until no target is above its limit."""
    target, fixed = {}, set()
    while True:
        rest = total - sum(target[s] for s in fixed)
        free = [s for s in sizes if s not in fixed]
        for s in free:
            target[s] = rest * weights[s] / sum(weights[x] for x in free)
        over = [s for s in free if target[s] > most * sizes[s]]
        if not over:
            return target
        for s in over:
            target[s] = float(most * sizes[s])
            fixed.add(s)


@pytest.fixture
def mixed(documents):
    rows = [(i, " x" * (i * 7 % 40), f"s{i % 7}" if i % 5 else "big") for i in range(400)]
    rows += [(1000, None, "s1"), (1001, "a b", None), (1002, "", "void"), (None, "c d e", "s2"), (7, " y" * 9, "s0")]
    return rows, documents(rows)


def test_plan(mixed):
    rows, docs = mixed
    found = mixing.plan_mix(docs, keep_source=True).collect()
    assert len(found) == len(rows)
    sizes = defaultdict(int)
    for _, text, source in rows:
        sizes[source] += len((text or "").split())
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    expected = slow_targets(sizes, weights, 1.5 * sum(sizes.values()))
    taken = defaultdict(int)
    for r in found:
        assert r.target == pytest.approx(expected[r.source])
        assert r.source_size == sizes[r.source]
        assert 0 <= r.taken <= 2 * r["size"]
        assert all(0 <= p.position <= 1 for p in r.passes)
        taken[r.source] += r.taken
    for source in sizes:
        assert taken[source] == pytest.approx(expected[source], abs=1)
    again = mixing.plan_mix(docs.repartition(3), keep_source=True).collect()
    assert sorted(map(repr, again)) == sorted(map(repr, found))


def test_positions_follow_the_schedule(spark, documents):
    """Halfway through training a fading source has given more than half of its words."""
    docs = documents([(i, "w", s) for i, s in enumerate("abc" * 300)])
    early = defaultdict(list)
    for r in mixing.plan_mix(docs, keep_source=True).collect():
        early[r.source] += [p.position < 0.5 for p in r.passes]
    share = {s: sum(x) / len(x) for s, x in early.items()}
    assert share["a"] == pytest.approx(0.55, abs=0.01)
    assert share["b"] == pytest.approx(0.5, abs=0.01)
    assert share["c"] == pytest.approx(0.375, abs=0.01)


def test_documents_stay_whole(mixed):
    """Every mixed text equals its source; a source misses its target by half of one document at most."""
    rows, docs = mixed
    out = mixing.mix_documents(docs)
    assert out.columns == docs.columns
    found = out.collect()
    known = {(i, text, source) for i, text, source in rows}
    assert all((r.doc_id, r.text, r.source) in known for r in found)
    taken, read, longest = defaultdict(int), defaultdict(int), defaultdict(int)
    for r in mixing.plan_mix(docs, keep_source=True).collect():
        taken[r.source] += r.taken
        longest[r.source] = max(longest[r.source], r["size"])
    for r in found:
        read[r.source] += len(r.text.split())
    assert all(abs(taken[s] - read[s]) <= longest[s] / 2 for s in taken)
    assert sorted(map(repr, mixing.mix_documents(docs.repartition(3)).collect())) == sorted(map(repr, found))


def test_empty_table(documents):
    assert mixing.plan_mix(documents([])).collect() == []
    assert mixing.mix_documents(documents([])).collect() == []
    assert [r.taken for r in mixing.plan_mix(documents([None, ""])).collect()] == [0, 0]
