import random
import re

from schoolscope.llm import quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def slow_figures(text):
    text = text or ""
    w = WORD.findall(text)
    windows = [tuple(w[i:i + 8]) for i in range(len(w) - 7)]
    covered = {j for i, x in enumerate(windows) if windows.count(x) > 1 for j in range(i, i + 8)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    repeats = sum(x in lines[:i] for i, x in enumerate(lines))
    return (len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in text), repeats, len(covered),
            len(w) < 20 or 100 * len(covered) > 30 * len(w))


def texts():
    rng = random.Random(3)
    made = [None, "", " \n\t", "one", "a b c d e f g h", "a " * 40, "é ü\x0bx # | <b>\n\n \nx\nx\nx"]
    for _ in range(60):
        w = [rng.choice("ab cd ef gh é".split()) for _ in range(rng.randint(5, 60))]
        made.append("".join(x + rng.choice(" \n\t ") for x in w))
    return made


def test_figures_match_plain_definition(documents):
    rows = {r.doc_id: r for r in quality.quality_report(documents(texts())).collect()}
    for i, text in enumerate(texts()):
        r = rows[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == slow_figures(text)
        assert not (r.base_failed and r.kept)


def prose(n, seed):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("aeioulnrst") for _ in range(rng.randint(2, 8))) for _ in range(n)) + "."


def test_cascade_keeps_prose_and_drops_junk(documents):
    good = [prose(200, i) for i in range(5)]
    junk = [None, "", "too short", " ".join(f"{w}###" for w in prose(50, 9).split()),
            prose(60, 8).upper().replace(" ", "!! "), " ".join(w + " " + w for w in prose(40, 7).split()),
            (prose(12, 6) + "\n") * 9, " | ".join(prose(80, 5).split())]
    docs = documents(good + junk)
    kept = quality.keep_good_documents(docs)
    assert kept.columns == docs.columns
    assert sorted(r.text for r in kept.collect()) == sorted(good)
    assert sorted(r.doc_id for r in quality.quality_report(docs).where("kept").collect()) == list(range(5))


def test_rule_order_does_not_change_the_result(documents):
    docs = documents([t or "" for t in texts()])
    found = {tuple(sorted(r.doc_id for r in docs.where(
        quality.first_failure(docs["text"], quality.words(docs["text"]), rules).isNull()).collect()))
        for rules in (quality.RULES, quality.RULES[::-1])}
    assert len(found) == 1


def test_empty_table(documents):
    assert quality.quality_report(documents([])).collect() == []
    assert quality.keep_good_documents(documents([])).collect() == []
