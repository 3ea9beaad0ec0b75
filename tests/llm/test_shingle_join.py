import random

import numpy as np
import pyarrow as pa
import pytest

from schoolscope.llm import shingle_join
from schoolscope.llm.words import find_words


def slow_words(text, lower=True):
    text = "".join(c.lower() if lower and "A" <= c <= "Z" else c for c in text or "")
    for space in "\t\n\x0b\x0c\r":
        text = text.replace(space, " ")
    return [w for w in text.split(" ") if w]


def slow_sets(texts, n=4):
    words = [slow_words(t) for t in texts]
    return [{tuple(w[i:i + n]) for i in range(max(1, len(w) - n + 1))} if w else set() for w in words]


def slow_groups(texts, percent):
    sets, root = slow_sets(texts), list(range(len(texts)))
    links = [(i, j) for i in range(len(sets)) for j in range(i) if sets[i] and sets[j]
             and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j])]
    changed = True
    while changed:
        changed = False
        for i, j in links:
            low = min(root[i], root[j])
            changed |= root[i] != root[j]
            root[i] = root[j] = low
    return [(i, len(s), r) for i, (s, r) in enumerate(zip(sets, root))]


def family_texts(rng, families=14, copies=9):
    """Random texts, and copies with some words replaced, so that similarities lie around the limit."""
    passage = [f"common{k}" for k in range(40)]
    texts = [None, "", " \n\t", "One", "one", "two Words", "two words", "a b c d", "a b c d e", "A b\x0bc d"]
    for k in range(families):
        words = [f"w{rng.randrange(5000)}" for _ in range(rng.choice([5, 9, 20, 60, 150, 400]))]
        words += passage if k % 3 == 0 else []
        for _ in range(copies):
            copy = list(words)
            for _ in range(rng.randrange(1 + len(words) // 25)):
                copy[rng.randrange(len(copy))] = f"new{rng.randrange(10**6)}"
            texts.append(" ".join(copy))
        texts.append(" \n".join(words).upper())
    return texts


@pytest.mark.parametrize(("percent", "tree"), [(85, 8192), (60, 5)])
def test_groups_equal_all_pairs(spark, documents, monkeypatch, percent, tree):
    monkeypatch.setattr(shingle_join, "TREE_POINTS", tree)
    texts = family_texts(random.Random(percent))
    found = shingle_join.similar_documents(documents(texts), "doc_id", percent=percent).collect()
    assert sorted(tuple(r) for r in found) == slow_groups(texts, percent)


def test_tree_gives_every_possible_pair():
    rng = np.random.default_rng(3)
    centres = rng.integers(0, 12, (40, 24))
    points = np.maximum(0, np.repeat(centres, 8, 0) + rng.integers(-1, 2, (320, 24))).astype(np.uint32)
    roots = rng.integers(0, 60, 320)
    sizes, shared = points.sum(1), np.minimum(points[:, None], points[None]).sum(2)
    wanted = {(i, j) for i in range(320) for j in range(i)
              if roots[i] != roots[j] and shared[i, j] * 185 >= 85 * (sizes[i] + sizes[j])}
    a, b = shingle_join.close_points(points, roots)
    pairs = [(max(x), min(x)) for x in zip(a.tolist(), b.tolist())]
    assert len(pairs) == len(set(pairs)) and set(pairs) == wanted


def test_linked_sets_share_a_mark():
    """Sets just at the limit, of many sizes, meet in at least one group."""
    rng = np.random.default_rng(4)
    for size in [1, 4, 6, 7, 13, 20, 21, 50, 100, 333, 2000]:
        for _ in range(20):
            whole = np.unique(rng.integers(0, 2**64, size, np.uint64))
            gone = rng.permutation(size)[:size * 15 // 100]
            part = np.delete(whole, gone)
            assert len(whole) < 7 or set(shingle_join.group_marks(whole)) & set(shingle_join.group_marks(part))


def test_rows_without_id_and_repeated_rows(spark):
    text = " ".join(f"w{i}" for i in range(50))
    rows = [(None, text), (7, text), (7, text), (9, text + " more"), (None, "alone in the world here"), (3, None)]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, node string, id int")
    found = sorted(map(tuple, shingle_join.similar_documents(docs).collect()), key=str)
    assert found == sorted([(None, 47, 7), (7, 47, 7), (7, 47, 7), (9, 48, 7), (None, 2, None), (3, 0, 3)], key=str)
    assert shingle_join.similar_documents(docs.limit(0)).count() == 0


def test_words_of_a_batch():
    texts = [None, "Ab  cd", "", "cd", " x y \x1f AB ab", "ab"]
    words = find_words(pa.array(["skipped", *texts]).slice(1), lower=True)
    spans = [bytes(words.data[a:b]).decode() for a, b in zip(words.starts, words.ends)]
    assert spans == [w for t in texts for w in slow_words(t)]
    assert len(set(words.hashes.tolist())) == len(set(spans))
    assert words.first.tolist() == [0, 0, 2, 2, 3, 7, 8]
