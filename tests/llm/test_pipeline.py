"""All stages together, from a documents table to training sequences."""

import random
from collections import defaultdict

import tiktoken

import corpus_pipeline
from schoolscope.llm import tokens


def _decoder() -> tiktoken.Encoding:
    return tokens._encodings(tokens.vocabulary_path())[0]


def test_documents_become_sequences(documents, spark, tmp_path):
    """Texts and the key are made up for the test."""
    rng = random.Random(8)
    words = [f"{a}{b}" for a in ("ka", "lo", "mi", "nu", "pe") for b in ("ra", "sto", "vel", "win", "xa", "yo")]
    texts = {i: " ".join(rng.choice(words) for _ in range(rng.randint(60, 400))) for i in range(60)}
    texts[1] += " password = abcd12345678 and more"
    rows = [(i, t, f"s{i % 3}") for i, t in texts.items()]
    rows += [(100 + i, texts[i], "s0") for i in range(20)] + [(200, "too short", "s1"), (201, None, "s1"), (202, "same " * 300, "s2")]
    documents(rows).write.parquet(str(tmp_path / "documents.parquet"))
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    sequences, pieces = defaultdict(list), defaultdict(list)
    for r in packed:
        sequences[r.sequence_id].append((r.offset, r.length))
        pieces[r.doc_id].append((r.sequence_id, r.piece, r.ids))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 2048
    assert len(pieces) > 30 and set(pieces) <= set(texts), "copies and poor documents are gone, good ones stay"
    for doc_id, found in pieces.items():
        for _, _, ids in found:
            text = _decoder().decode([int.from_bytes(ids[k:k + 4], "little") for k in range(0, len(ids) - 4, 4)])
            assert text == texts[doc_id].replace("password = abcd12345678", "[SECRET]")
