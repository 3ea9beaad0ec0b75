import random
from collections import defaultdict
from itertools import accumulate
from zlib import crc32

import pytest

from schoolscope.llm import sharding


def slow_minimax(sizes, shards):
    """Smallest possible largest sum over contiguous shards, by dynamic programming."""
    ends = [0, *accumulate(sizes)]
    best = ends[:]
    for _ in range(shards - 1):
        best = [min(max(best[j], ends[i] - ends[j]) for j in range(i + 1)) for i in range(len(ends))]
    return best[-1]


@pytest.mark.parametrize("first_bits", [2, 16])
@pytest.mark.parametrize("hot", [0, 5000])
def test_largest_shard_is_minimal(spark, monkeypatch, first_bits, hot):
    monkeypatch.setattr(sharding, "FIRST_BITS", first_bits)
    monkeypatch.setattr(sharding, "AROUND", 0)
    rng = random.Random(first_bits + hot)
    sizes = {rng.getrandbits(64) - 2**63: rng.randint(1, 90) for _ in range(150)}
    sizes[7] = hot + 1
    groups = spark.createDataFrame(list(sizes.items()), "key long, size long")
    starts = sharding.shard_starts(groups, 5)
    sums = defaultdict(int)
    for key, size in sizes.items():
        sums[sum(key >= s for s in starts)] += size
    assert max(sums.values()) == slow_minimax([sizes[k] for k in sorted(sizes)], 5)


def test_documents(documents):
    rows = [(i % 90, f"text {i % 37} é" * (i % 11)) for i in range(300)] + [(None, None), (4, None), (4, "")]
    docs = documents(rows)
    sharded = sharding.shard_documents(docs)
    assert sharded.columns == [*docs.columns, "shard", "slot"]
    found = sharded.collect()
    assert len(found) == 303
    shard_of, slots = {}, defaultdict(list)
    for r in found:
        assert shard_of.setdefault(r.text or "", r.shard) == r.shard
        slots[r.shard].append(r.slot)
    for found_slots in slots.values():
        assert sorted(found_slots) == list(range(len(found_slots)))
    assert sorted(map(repr, (r[:-2] for r in found))) == sorted(map(repr, map(tuple, docs.collect())))


def test_job_columns(documents, spark, tmp_path):
    rows = [(i % 90, f"text {i % 37} é" * (i % 11)) for i in range(300)] + [(None, None), (4, None), (4, "")]
    documents(rows).write.parquet(str(tmp_path / "documents.parquet"))
    found = sharding.shard_documents_job(spark, str(tmp_path)).collect()
    expected = sorted((i or -1, len((t or "").encode()) + 1, crc32((t or "").encode())) for i, t in rows)
    assert sorted((r.doc_id or -1, r["size"], r.text_crc32) for r in found) == expected


def test_few_groups_and_empty_table(documents):
    assert sharding.shard_documents(documents([])).collect() == []
    assert len({r.shard for r in sharding.shard_documents(documents(["a", "a", "b"])).collect()}) == 2
