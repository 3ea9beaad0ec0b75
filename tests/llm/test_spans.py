"""Personal data and secrets.  All addresses, numbers and keys here are made up for the tests."""

import hashlib
import random
import re

from schoolscope.llm import personal_data, secrets

SSN = "Her social security number is 123-45-6789."


def luhn(digits):
    return sum(sum(divmod(int(d) * (i % 2 + 1), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def slow_personal(text):
    """The base spans by plain patterns."""
    text, found = text or "", []
    checks = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) < 256 for p in m.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(re.sub("[^0-9]", "", m)) <= 19
         and luhn(re.sub("[^0-9]", "", m))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(re.sub("[^0-9]", "", m)) <= 15)]
    for kind, pattern, valid in checks:
        found += [f"{kind}:{m.start()}:{m.end()}" for m in re.finditer(pattern, text) if valid(m[0])]
    return ",".join(found)


def slow_secrets(text):
    text, found = text or "", []
    checks = [(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 8),
              ("AKIA[A-Z0-9]+", 0, 16), ("[0-9a-f]+", 0, 32)]
    for k, (pattern, group, least) in enumerate(checks):
        found += [(m.start(), k, m.end()) for m in re.finditer(pattern, text) if len(m[group]) >= least]
    return ",".join(f"{('assign', 'access', 'hex')[k]}:{s}:{e}" for s, k, e in sorted(found))


def noisy(parts, seed, n):
    rng = random.Random(seed)
    return [None, "", *["".join(rng.choice(parts) for _ in range(rng.randint(1, 14))) for _ in range(n)]]


def test_base_personal_data_matches_plain_patterns(documents, spark, tmp_path):
    parts = ["a", "b.c", "@", "x-y.org", ".", " ", "+", "+1 (555) 010-9999", "10.0.255.7", "256", "4539 1488 0343 6467",
             "4539148803436467", "-", "007", "é😀", "\n", "00000000000000000", "%", "me+x@a.b"]
    texts = noisy(parts, 1, 400) + ["a" * 300000, "1" * 200000, "a." * 100000 + "@b", "x@" + "a." * 60000 + "b", "1-" * 50000]
    docs = documents(texts)
    rows = personal_data.find_personal_data(docs).select(
        "doc_id", personal_data.span_list(personal_data.F.col("base")).alias("spans")).collect()
    for r in rows:
        text = texts[r.doc_id]
        assert r.spans == (slow_personal(text) if len(text or "") < 9999 else r.spans), text
    assert len(rows) == len(texts)


def test_checksums_and_context_add_spans(documents):
    texts = ["Pay to GB82 WEST 1234 5698 7654 32 please", "Pay to GB83 WEST 1234 5698 7654 32 please", SSN,
             "Part 123-45-6789 is out of stock"]
    found = {r.doc_id: [texts[r.doc_id][s.start:s.end] for s in r.more]
             for r in personal_data.find_personal_data(documents(texts)).collect()}
    assert found == {0: ["GB82 WEST 1234 5698 7654 32"], 1: [], 2: ["123-45-6789"], 3: []}


def test_lists_and_words_after_account_numbers(documents):
    numbers = [f"{n}-45-6789" for n in range(123, 143)]
    texts = ["social security numbers: " + ", ".join(numbers), "Part 123-45-6789, 234-56-7891",
             "ES91 2100 0418 4502 0005 1332 BIC CAIXESBB", "GB82 WEST 1234 5698 7654 32 OR NO93 8601 1117 947 NOW"]
    found = {r.doc_id: [texts[r.doc_id][s.start:s.end] for s in r.more]
             for r in personal_data.find_personal_data(documents(texts)).collect()}
    assert found == {0: numbers, 1: [], 2: ["ES91 2100 0418 4502 0005 1332"],
                     3: ["GB82 WEST 1234 5698 7654 32", "NO93 8601 1117 947"]}


def test_base_secrets_match_plain_patterns(documents, tmp_path):
    parts = ["token", "Secret", "passwd", "API_KEY", "apikey", "=", ": ", "'", '"', "abcd1234", "0f" * 17, "AKIA", "ABCD" * 4,
             " ", "é😀", "\n", "x", "ſecret", "toKen"]
    texts = noisy(parts, 2, 500)
    docs = documents(texts)
    for r in secrets.scan_secrets(docs, keep=["doc_id"]).collect():
        assert ",".join(f"{s.kind}:{s.start}:{s.end}" for s in r.base) == slow_secrets(texts[r.doc_id])


def test_novel_strings_in_sensitive_context():
    key = hashlib.sha256(b"test").hexdigest()[:20].upper()
    assert [s.kind for s in secrets.find_secrets(f"use Bearer {key} here")[1]] == ["novel"]
    assert secrets.find_secrets("use Bearer authorization here")[1] == []
    assert secrets.find_secrets(f"{key} " + f"credentials {key}")[1] == []
    assert secrets.find_secrets(f"the number {key} is a part")[1] == []


def test_strings_near_any_sensitive_word_are_found():
    """The keys are made up for the test."""
    key = "q7Rk2mXw9LpZ4tVb"
    for before in ("SECRET_KEY = '", "SECRET_KEY=", "X-API-Key: ", "secret key: ", "my password is ",
                   "Authorization: Basic ", "the API key for the test site is "):
        text = f"{before}{key}' and more"
        assert [text[s.start:s.end] for s in secrets.find_secrets(text)[1]] == [key], before
        assert key not in secrets.mask_text(text)
    words = b"known report reports annual yearly acknowledge acknowledgement"
    for text in ("a token of acknowledgement", "access tokens changed on 2019-2020.annual.report", f"authors write {key}"):
        assert secrets.find_secrets(text, words) == ([], [])


def test_corpus_words_are_not_secrets(documents):
    """Only the compressor tells a plain word near "token" from a key; both keys are made up for the test."""
    texts = ["This acknowledgement is long."] * 3 + ["The token acknowledgement came", "The token qXrkTmXwQLpZbtVb came",
                                                     "Bearer qXrkTmXwLLpZbtVb; password = abcd12345678"]
    rows = {r.doc_id: r for r in secrets.secret_report(documents(texts)).collect()}
    assert [rows[i].spans for i in (3, 4, 5)] == ["", "novel:10:26", "novel:7:23,assign:25:48"]
    assert (rows[5].n_assign, rows[5].n_access, rows[5].n_hex) == (1, 0, 0)
    assert rows[5].base_sha256 == hashlib.sha256(b"assign:25:48").hexdigest()


def test_masking(documents):
    texts = ["my password=abcd12345678 ok", "clean", None, "token = " + "0f" * 20 + " end"]
    docs = documents(texts)
    out = secrets.mask_secrets(docs)
    assert out.columns == docs.columns
    rows = {r.doc_id: (r.text, r.n_chars) for r in out.collect()}
    assert rows == {0: ("my [SECRET] ok", 14), 1: ("clean", 5), 2: (None, 0), 3: ("[SECRET] end", 12)}


def test_empty_table(documents):
    assert personal_data.find_personal_data(documents([])).collect() == []
    assert secrets.scan_secrets(documents([])).collect() == []
