import random

import pytest
import xxhash

from schoolscope.llm import simhash


def slow_fingerprint(text, n=4):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for space in "\t\n\x0b\x0c\r":
        words = words.replace(space, " ")
    words = [w for w in words.split(" ") if w]
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + n]).encode(), 42)
              for i in range(max(1, len(words) - n + 1))]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def slow_groups(prints, distance):
    """Union of all pairs within the distance: node -> smallest node."""
    root = {p: p for p in prints}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x
    for a in prints:
        for b in prints:
            if (a ^ b).bit_count() <= distance:
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    return {p: find(p) for p in prints}


def test_fingerprint_matches_plain_definition():
    texts = ["", " \t\n", "One", "one two three", "A b C d e F g", "Été É x y z a b", "w " * 70000]
    for text in texts:
        assert int.from_bytes(simhash.fingerprint(text.encode()), "big") == slow_fingerprint(text)


@pytest.mark.parametrize("distance", [2, 3, 4])
@pytest.mark.parametrize("limit", [8_000_000, 20_000])
def test_groups_equal_all_pairs(spark, monkeypatch, distance, limit):
    """Random fingerprints with families of close ones, with and without bucket splitting."""
    monkeypatch.setattr(simhash, "BUCKET_VARIANTS", limit)
    rng = random.Random(distance)
    prints = {0, 2**64 - 1}
    for _ in range(12):
        x = rng.getrandbits(64)
        prints.add(x)
        for _ in range(8):
            for _ in range(rng.randint(1, 4)):
                x ^= 1 << rng.randrange(64)
            prints.add(x)
    signed = {p: p - 2**64 if p >= 2**63 else p for p in prints}
    hashed = spark.createDataFrame([(i, signed[p]) for i, p in enumerate(sorted(prints))],
                                   "doc_id long, fingerprint long")
    found = simhash.group_fingerprints(hashed, distance=distance).collect()
    order = {signed[p]: i for i, p in enumerate(sorted(prints))}
    expected = {}
    for p, root in slow_groups(sorted(prints), distance).items():
        expected[signed[p]] = order[signed[root]]
    assert {r.node: r["first"].id for r in found} == expected


def test_odd_documents(documents):
    docs = documents([(5, None), (3, ""), (9, "a b c d e f"), (8, "A B c d\ne f"), (None, "a b c d e f"),
                      (9, "a b c d e f"), (11, "some other words entirely here now"), (None, "lonely text of nobody")])
    rows = simhash.near_duplicates(docs).collect()
    assert len(rows) == 8
    groups = sorted((r.doc_id or -1, r.component_id) for r in rows if r.component_id is not None)
    assert groups == [(-1, 8), (3, 3), (5, 3), (8, 8), (9, 8), (9, 8), (11, 11)]
    assert {r.fingerprint for r in rows if r.component_id == 3} == {"0" * 16}
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or -1, r.text) for r in kept.collect()) == [
        (-1, "lonely text of nobody"), (3, ""), (8, "A B c d\ne f"), (11, "some other words entirely here now")]


def test_empty_table(documents):
    assert simhash.near_duplicates(documents([])).collect() == []
    assert simhash.drop_near_duplicates(documents([])).collect() == []
