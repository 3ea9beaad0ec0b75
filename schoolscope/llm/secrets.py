"""Secrets in texts: known forms, and strings that a primed compressor finds new."""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from schoolscope.llm.batches import append_columns, as_text
from schoolscope.llm.divergence import TERM_COUNTS, count_batches
from schoolscope.llm.personal_data import count_kind, span_list
from schoolscope.session import checkpoint_root, ship_package
from schoolscope.sources.tables import read_table

#: Words that code and settings files are full of; they prime the compressor, together with the corpus's own words.
IDENTIFIERS = """
import from return class function const static public private void string integer boolean true false null none
config settings options default environment production development staging localhost server client request response
username password secret token api_key access_key authorization bearer credentials private_key certificate
database connection host port user admin root example changeme placeholder undefined yourpassword your-token-here
https://www.example.com/path/index.html application/json content-type utf-8 version name value description
"""
#: Most frequent words of the corpus that do so, and the shortest of them.
DICTIONARY_WORDS, LEAST_LETTERS = 4096, 4
#: Words rarer than one in so many are left out.
RAREST_SHARE = 50_000
#: Characters on both sides of a candidate that prime the compressor as well.
CONTEXT_CHARS = 200
#: New bytes per character from which a candidate counts as incompressible.
LEAST_NOVELTY = 0.7
#: Characters between a sensitive word and a string that it may announce.
NEAR_CHARS = 40
MASK = "[SECRET]"
#: Known forms in the order in which they are listed, then other new strings.
KINDS = ("assign", "access", "hex", "novel")

_ASSIGN = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{32,}")
#: Words that announce a secret ("author" and "authority" do not), and strings long enough to be one.
_SENSITIVE = re.compile(r"(?ai:passw(?:or)?d|passphrase|pwd|secret|token|credentials?|bearer"
                        r"|(?:api|private|access)[_ -]?key|auth(?!or(?!i[sz]))[a-z_]*)")
_STRING = re.compile(r"(?<![A-Za-z0-9+/_.-])[A-Za-z0-9+/_.-]{12,}={0,2}")
_HINTS = ("password", "passwd", "secret", "token", "apikey", "api_key")
_MORE_HINTS = (*_HINTS, "api", "bearer", "credential", "passphrase", "pwd", "private", "access", "auth")


class Span(NamedTuple):
    """A secret in code points, end exclusive; ``novelty`` is in new bytes per character."""

    kind: str
    start: int
    end: int
    novelty: float


_FIELDS = T.StructType([T.StructField(name, T.ArrayType(T.StructType([
    T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()),
    T.StructField("end", T.IntegerType()), T.StructField("novelty", T.DoubleType())])))
    for name in ("base", "more")])


def learn_words(docs: DataFrame, text_col: str = "text", words: int = DICTIONARY_WORDS) -> bytes:
    """The corpus's most frequent words as a dictionary for the compressor, the most frequent last."""
    ship_package(docs.sparkSession)
    checkpoint_root(docs.sparkSession)
    texts = docs.select(F.coalesce(text_col, F.lit("")).alias("text"), F.lit("").alias("lang"), F.lit("").alias("source"))
    counts = (texts.mapInArrow(count_batches, TERM_COUNTS).where(F.length("term") >= LEAST_LETTERS)
              .groupBy("term").agg(F.sum("count").alias("count")).checkpoint())
    total = counts.agg(F.sum("count")).first()[0] or 0
    # Words with at least this share of all are few in any corpus, so that is all the driver sees.
    top = (counts.where(F.col("count") * RAREST_SHARE >= total).orderBy(F.desc("count"), "term").limit(words).collect())
    return " ".join(r["term"] for r in reversed(top)).encode()


@cache
def _compressor(words: bytes) -> zstandard.ZstdCompressor:
    known = zstandard.ZstdCompressionDict(IDENTIFIERS.encode() + words, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(level=9, dict_data=known, write_content_size=False)


def novelty(text: str, start: int, end: int, words: bytes = b"") -> float:
    """Compressed bytes that a string adds to the text around it, per character; its later repeats don't count."""
    own = text[start:end]
    before, after = text[max(0, start - CONTEXT_CHARS):start], text[end:end + CONTEXT_CHARS].replace(own, "")
    compress = _compressor(words).compress
    sizes = [len(compress(part.encode("utf-8", "replace"))) for part in (before + own + after, before + after)]
    return (sizes[0] - sizes[1]) / max(1, end - start)


def announced_strings(text: str) -> Iterator[tuple[int, int]]:
    """Strings that follow a sensitive word within ``NEAR_CHARS``.

    They have a letter and a long part without punctuation, unlike dates and file names.
    """
    words = [m.end() for m in _SENSITIVE.finditer(text)]
    for m in _STRING.finditer(text) if words else ():
        k = bisect_right(words, m.start())
        if k and m.start() - words[k - 1] <= NEAR_CHARS and re.search("[A-Za-z]", m[0]) and re.search("[A-Za-z0-9]{10}", m[0]):
            yield m.span()


def find_secrets(text: str, words: bytes = b"") -> tuple[list[Span], list[Span]]:
    """Secrets of the known forms, and other incompressible strings that sensitive words announce.

    Known forms are values assigned to a secret's name (8 characters or more),
    access keys (16 or more) and hexadecimal runs (32 or more); they are
    ordered by start, then in this order.  ``words`` primes the compressor
    (see ``learn_words``), so that plain words are nothing new to it.
    """
    low, base, more = text.lower(), [], []
    if any(h in low for h in _HINTS):
        base += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[1]) >= 8]
    if "AKIA" in text:
        base += [("access", *m.span()) for m in _ACCESS.finditer(text) if len(m[0]) >= 16]
    base += [("hex", *m.span()) for m in _HEX.finditer(text)]
    base.sort(key=lambda s: s[1])
    if any(h in low for h in _MORE_HINTS):
        for start, end in announced_strings(text):
            if (not any(s < end and start < e for _, s, e in base)
                    and (new := novelty(text, start, end, words)) >= LEAST_NOVELTY):
                more.append(Span("novel", start, end, new))
    return [Span(k, s, e, novelty(text, s, e, words)) for k, s, e in base], more


def scan_secrets(docs: DataFrame, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Append ``base`` and ``more``, the secrets in each whole text (see ``find_secrets``).

    NULL and empty texts have none.  The corpus's own words are learned first.
    """
    words = learn_words(docs, text_col)

    def compute(texts: pa.Array):
        found = [find_secrets(t, words) for t in as_text(texts)]
        return [[[s._asdict() for s in spans[i]] for spans in found] for i in (0, 1)]

    return append_columns(docs, text_col, _FIELDS, compute, keep)


def mask_text(text: str | None, words: bytes = b"") -> str | None:
    """The text with every secret replaced by a mark; overlapping secrets share one."""
    if not text:
        return text
    base, more = find_secrets(text, words)
    out, at = [], 0
    for _, start, end, _ in sorted([*base, *more], key=lambda s: s.start):
        if start >= at:
            out += [text[at:start], MASK]
        at = max(at, end)
    return "".join([*out, text[at:]])


def mask_secrets(docs: DataFrame, text_col: str = "text", chars_col: str = "n_chars") -> DataFrame:
    """All documents with their secrets masked.

    Other columns stay, but ``chars_col``, if there is one, is counted anew
    where the text changed.
    """
    masked, words = "__masked", learn_words(docs, text_col)
    fields = T.StructType([T.StructField(masked, T.StringType())])
    out = append_columns(docs, text_col, fields, lambda texts: [[mask_text(t, words) for t in texts.to_pylist()]])
    if chars_col in docs.columns:
        changed = F.col(masked) != F.col(text_col)
        out = out.withColumn(chars_col, F.when(changed, F.length(masked)).otherwise(F.col(chars_col)))
    return out.withColumn(text_col, F.col(masked)).select(*docs.columns)


def secret_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts and positions of secrets in every document; ``spans`` lists all by start, then by kind."""
    found = scan_secrets(docs.select(id_col, text_col), text_col, [id_col])
    counts = [count_kind("base", k).alias(f"n_{k}") for k in KINDS[:3]]
    place = F.transform(F.concat("base", "more"), lambda s: F.struct(
        s["start"].alias("start"), F.array_position(F.array(*map(F.lit, KINDS)), s["kind"]).alias("order"),
        s["end"].alias("end"), s["kind"].alias("kind")))
    return found.select(id_col, *counts, F.sha2(span_list(F.col("base")), 256).alias("base_sha256"),
                        span_list(F.array_sort(place)).alias("spans"))


def secrets_job(spark: SparkSession, tables: str) -> DataFrame:
    """Counts and positions of secrets in all documents."""
    return secret_report(read_table(spark, tables, "documents", ["doc_id", "text"]))
