import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from schoolscope.llm import packing, tokens


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_ids_equal_the_tokenizers_library(tokenizer):
    rng = random.Random(1)
    parts = ["a", "b c", " ", "  ", "\n", "\t", ".", "é", "日本", "'s", "12", "\r\n", "\x1c", "\x85", "<|endoftext|>", "😀"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 12))) for _ in range(5000)]
    path = tokens.vocabulary_path()
    for text, expected in zip(texts, tokenizer.encode_batch(texts, add_special_tokens=False)):
        assert list(tokens.encode(text, path)) == expected.ids


@pytest.mark.parametrize("seed", range(4))
def test_plan_is_valid_and_tight(seed):
    rng = random.Random(seed)
    lengths = [min(2048, int(rng.lognormvariate(5 + seed * 0.5, 1)) + 1) for _ in range(20000)] + [2048] * 50
    counts = Counter(lengths)
    places = defaultdict(list)
    ranks = defaultdict(list)
    for length, rank, n, first, offset in packing.plan_sequences(dict(counts)):
        ranks[length] += range(rank, rank + n)
        for s in range(first, first + n):
            places[s].append((offset, length))
    assert {k: sorted(v) for k, v in ranks.items()} == {k: list(range(n)) for k, n in counts.items()}
    for found in places.values():
        at = 0
        for offset, length in sorted(found):
            assert offset == at
            at += length
        assert at <= 2048
    assert len(places) <= 1.01 * sum(lengths) / 2048 + 1


def test_documents(documents, tokenizer):
    rng = random.Random(5)
    texts = [None, "", "one word", "x y " * 9000] + ["word " * rng.randint(1, 900) for _ in range(60)]
    docs = documents([*enumerate(texts), (4, texts[4]), (None, "no id")])
    rows = packing.pack_documents(docs).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        own = sorted(pieces[i], key=lambda r: r.piece)
        assert sum(r.length for r in own) == len(ids) * (2 if i == 4 else 1)
        for r in own:
            assert r.ids == ids[r.start:r.start + r.length].tobytes()
        assert all(r.length == 2048 for r in own[1:]) or i == 4
    for found in sequences.values():
        at = 0
        for offset, length in sorted(found):
            assert offset == at
            at += length
        assert at <= 2048


def test_sequences_follow_the_stored_order(documents, spark, tmp_path, monkeypatch):
    monkeypatch.setattr(packing, "LEAST_BLOCK_TOKENS", 5000)
    rng = random.Random(6)
    path = str(tmp_path / "docs")
    docs = documents([(i, "word " * rng.randint(1, 900)) for i in range(300)])
    docs.repartitionByRange(3, "doc_id").sortWithinPartitions("doc_id").write.parquet(path)
    rows = corpus_pipeline.pack_sequences(spark, spark.read.parquet(path), "").collect()
    assert sorted(r.doc_id for r in rows) == list(range(300))
    tokens_before = np.cumsum([0] + [r.length for r in sorted(rows, key=lambda r: r.doc_id)])
    size = max(5000, -(-int(tokens_before[-1]) // packing.BLOCKS))
    blocks = [int(tokens_before[r.doc_id]) // size for r in sorted(rows, key=lambda r: r.sequence_id)]
    assert blocks == sorted(blocks) and blocks[-1] > 10


def test_empty_table(documents):
    assert packing.pack_documents(documents([])).collect() == []
