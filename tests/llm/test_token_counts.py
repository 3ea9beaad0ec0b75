import random
from functools import partial

from schoolscope.llm import token_counts, tokens

PARTS = ["a", "bc", " ", "  ", "\n", ".", "é", "日本", "'s", " word", " and", "12", "\t", " x" * 200, "<|endoftext|>", "", "'", "'ll", "|", "<|endo", "text|>", "\n\n"]

COUNT = partial(token_counts.count_ids, tokens.vocabulary_path())


def test_edits_equal_full_counts(monkeypatch):
    monkeypatch.setattr(token_counts, "SEGMENT_CHARS", 4)
    path, rng = tokens.vocabulary_path(), random.Random(1)
    count = partial(token_counts.count_ids, path)
    for _ in range(400):
        text = "".join(rng.choice(PARTS) for _ in range(rng.randint(0, 30)))
        counted = token_counts.CountedText(text, count)
        for _ in range(8):
            start = rng.randint(-2, len(text) + 2)
            stop = start + rng.choice([0, 0, 1, 2, 9, 500])
            new = "".join(rng.choice(PARTS) for _ in range(rng.randint(0, 3)))
            counted.edit(start, stop, new)
            start = max(0, min(start, len(text)))
            text = text[:start] + new + text[max(start, min(stop, len(text))):]
            assert counted.text == text
            assert counted.tokens[1] == len(tokens.encode(text, path))
            assert counted.chars[1] == len(text)


def test_documents(spark):
    long = "some words here and there " * 2000
    rows = [(1, long, [(30000, 30004, "new"), (5, 5, " more")]), (2, None, [(0, 0, "text now")]), (3, "", None),
            (4, "gone", [(0, 99, None), None, (None, 1, "x")]), (4, "gone", [])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, edits array<struct<start:int,stop:int,text:string>>")
    found = {(r.doc_id, r.tokens_before): r for r in token_counts.recount_edited(docs, COUNT).collect()}
    path = tokens.vocabulary_path()
    edited = long[:30000] + "new" + long[30004:]
    edited = edited[:5] + " more" + edited[5:]
    first = found[1, len(tokens.encode(long, path))]
    assert first.tokens_after == len(tokens.encode(edited, path))
    assert first.encoded_chars < 2000
    assert found[2, 0].tokens_after == len(tokens.encode("text now", path))
    assert found[3, 0].tokens_after == 0
    assert len(found) == 4
    assert token_counts.recount_edited(docs.limit(0), COUNT).collect() == []


def test_each_edit_counts_little_again():
    """Texts that grow at one place, and texts without spaces."""
    for text, new in (("start ", "more words "), ("日本語の文、とても長い。" * 900, "新しい、"), ("x=1\n" * 4000, "y=2\n")):
        counted = token_counts.CountedText(text, COUNT)
        for k in range(2000):
            place = len(counted.text) if k % 2 else len(text) // 2
            before = counted.encoded
            counted.edit(place, place, new)
            assert counted.encoded - before < 2000
        assert counted.tokens[1] == COUNT(counted.text)


def test_words_after_stored_edits(spark):
    docs = spark.createDataFrame([(1, "one two three"), (2, None), (3, "école x9y")], "doc_id long, text string")
    edits = spark.createDataFrame([(3, 1, 3, 4, ""), (1, 1, -5, 3, "1"), (2, 1, 99, 2, " four"), (4, 7, 0, 0, "lost"), (5, 2, 0, 9, "a-b")],
                                  "edit_id long, doc_id long, start long, stop long, text string")
    found = token_counts.recount_edited(token_counts.with_edits(docs, edits), token_counts.count_words).collect()
    expected = "1 to three four"
    assert {r.doc_id: (r.edits, r.n_chars, r.tokens_after) for r in found} == {1: (3, len(expected), 3), 2: (1, 3, 2), 3: (0, 9, 3)}
