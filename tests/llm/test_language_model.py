import math
import random
from collections import Counter
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from schoolscope.llm import language_model as lm


def slow_forward(model, text):
    """Sum over all state paths."""
    now = model.start * model.outputs[text[0]]
    for symbol in text[1:]:
        now = (now @ model.moves) * model.outputs[symbol]
    return math.log10(now.sum())


def test_forward_and_expected_counts(monkeypatch):
    monkeypatch.setattr(lm, "BATCH_WORDS", 40)
    rng = np.random.default_rng(2)
    overall = np.full(6, 1 / 6)
    model = lm.fitted(rng.random(3), rng.random((3, 3)) * 9, rng.random((6, 3)) * 900, overall)
    texts = [rng.integers(0, 6, n) for n in (5, 1, 17, 5, 60, 2)]
    found = lm.run_model(model, texts, True)
    assert found.scores == pytest.approx([slow_forward(model, t) for t in texts])
    assert found.start.sum() == pytest.approx(6)
    assert found.moves.sum() == pytest.approx(sum(len(t) - 1 for t in texts))
    assert found.outputs.sum(1) == pytest.approx(np.bincount(np.concatenate(texts), minlength=6))
    better = lm.fitted(*found[:3], overall)
    assert lm.run_model(better, texts, False).scores.sum() > found.scores.sum()


def test_stored_numbers_compress():
    """Of frequent words three quarters of the bytes are runs of zeros."""
    rng = np.random.default_rng(4)
    for numbers in (rng.integers(0, 256, 20_000, np.int32), np.array([0, 2**31 - 1, 70_000], np.int32), np.empty(0, np.int32)):
        packed = lm._packed(numbers)
        assert len(packed) == numbers.nbytes and lm._unpacked(packed).tolist() == numbers.tolist()
    frequent = rng.integers(0, 256, 20_000, np.int32)
    assert len(pa.compress(lm._packed(frequent), "lz4_raw")) < 0.3 * frequent.nbytes


def test_scores(documents, monkeypatch):
    """Two made-up languages: the model must beat word counts on documents it has not seen."""
    monkeypatch.setattr(lm, "OWN_WORDS", 60)
    rng = random.Random(3)
    words = [[f"{x}{i}" for i in range(50)] for x in ("ab", "Ño")]
    rows = [(i, " ".join(rng.choice(words[i % 2]) for _ in range(rng.randint(1, 80)))) for i in range(400)]
    rows += [(1000, None), (1001, ""), (None, "AB1 never seen"), (7, "Ab1\tab2")]
    found = lm.score_documents(documents(rows)).collect()
    assert len(found) == len(rows)

    def tokens(text):
        return [*(text or "").replace("A", "a").replace("B", "b").split(), None]

    held = {i: crc32(str("" if i is None else i).encode()) % 10 == 0 for i, _ in rows}
    counts = Counter(w for i, t in rows if not held[i] for w in tokens(t))
    total = sum(counts.values())
    expected = sorted((i or -1, held[i], len(tokens(t)), sum(w in counts for w in tokens(t)), total, round(sum(
        math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in tokens(t)), 6)) for i, t in rows)
    assert sorted((r.doc_id or -1, r.held_out, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6))
                  for r in found) == expected
    unseen = [r for r in found if r.held_out]
    assert sum(r.score for r in unseen) > sum(r.base_score for r in unseen) * 0.95
    assert all(r.score < 0 for r in found)


def test_rarer_words_have_states_of_their_own(documents, monkeypatch):
    """Two made-up languages whose words share their endings: only the words themselves tell them apart."""
    rng = random.Random(5)
    words = [[f"{x}{i:02d}end" for i in range(40)] for x in "pq"]
    rows = [(i, " ".join(rng.choice(words[i % 2]) for _ in range(60))) for i in range(600)]
    scores = []
    for limit in (1, 1000):
        monkeypatch.setattr(lm, "OWN_WORDS", limit)
        found = [r for r in lm.score_documents(documents(rows)).collect() if r.held_out]
        scores.append(sum(r.score for r in found) / sum(r.base_score for r in found))
    assert scores[1] < 0.9
    assert scores[0] < 1.01


def test_probabilities_of_all_words_add_up(documents, monkeypatch):
    """One-word texts made up for the test: all possible ones together have at most probability one."""
    monkeypatch.setattr(lm, "OWN_WORDS", 5)
    rng = random.Random(6)
    words = [f"w{i}" for i in range(30)]
    rows = [(i, " ".join(rng.choices(words, range(1, 31), k=rng.randint(0, 3)))) for i in range(300)]
    found = lm.score_documents(documents(rows + [(1000 + i, w) for i, w in enumerate(["", *words])])).collect()
    assert 0.2 < sum(10**r.score for r in found if r.doc_id >= 1000) <= 1


def test_empty_table(documents):
    assert lm.score_documents(documents([])).collect() == []
