import random
import re
from collections import Counter, defaultdict

import pytest

from schoolscope.llm import divergence


def slow_divergence(rows, least, top=50):
    groups, holders, counts = set(), defaultdict(Counter), Counter()
    for text, lang, source in rows:
        lang, source = lang or "", source or ""
        groups.add((lang, source))
        terms = ["".join(c.lower() if c < "\x80" else c for c in t)
                 for t in re.findall("[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        holders[lang].update(set(terms))
        for t in terms:
            counts[lang, source, t] += 1
    found = set()
    for lang in {g[0] for g in groups}:
        kept = sorted(t for t, n in holders[lang].items() if n >= least)
        sources = sorted(s for known, s in groups if known == lang)

        def shares(of, kept=kept, lang=lang):
            own = [sum(counts[lang, s, t] for s in of) for t in kept]
            return [1 + 10**9 * (c + 5) // (sum(own) + 5 * len(kept)) for c in own]
        share, whole = {s: shares([s]) for s in sources}, shares(sources)
        for s in sources:
            pairs = [(-sum(abs(p - q) for p, q in zip(share[s], share[o])), o) for o in sources if o != s]
            over = [(q - p, t) for t, p, q in zip(kept, share[s], whole) if counts[lang, s, t] and p > q]
            for part, items in (("pair", pairs), ("term", over)):
                items.sort(key=lambda x: (x[0], x[1].encode()))
                found |= {(lang, s, part, t, -v, k + 1) for k, (v, t) in enumerate(items) if part == "pair" or k < top}
    return found


@pytest.mark.parametrize(("least", "block"), [(3, 2**24), (1, 300), (10**6, 2**24)])
def test_equals_plain_counts(spark, monkeypatch, least, block):
    monkeypatch.setattr(divergence, "BLOCK_BYTES", block)
    rng = random.Random(least)
    terms = ["a", "A", "the", "Eight888", "exactly8", "exactly8x", "ninechars", "sixteencharacter", "sixteencharactex",
             "seventeencharacte", "Seventeencharactf", "été", "Éte", "日本語のとても長い単語です", "x" * 40, "\U0001f600"]
    rows = [(" ".join(rng.choices(terms, k=rng.randrange(30))), rng.choice(["en", "de", None]), rng.choice(["s1", "s2", "é", None]))
            for _ in range(60)]
    rows += [(None, "fr", "s1"), ("", "fr", "s2"), ("12 - 3", "", ""), ("word", "it", "only")] + rows[:2]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "text string, lang string, source string, term string")
    found = [tuple(r) for r in divergence.source_divergence(docs, least=least).collect()]
    assert len(found) == len(set(found)) and set(found) == slow_divergence(rows, least)


def test_no_documents(spark, documents):
    assert divergence.source_divergence(documents([])).count() == 0
