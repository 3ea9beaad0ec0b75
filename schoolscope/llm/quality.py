"""Quality rules for documents, applied as a short-circuit cascade."""

from __future__ import annotations

import time
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from schoolscope.llm.mixing import SPACE
from schoolscope.sources.tables import read_table

#: Words of a window that is looked for again in the same text.
WINDOW = 8
#: Rows on which costs and rejection rates of the rules are estimated.
SAMPLE_ROWS = 2000
SYMBOLS = "#*$%&|<>"


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """Bind a value that ``use`` needs more than once, so it is computed once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def words(text: Column) -> Column:
    """The words of a text, separated by ASCII white space."""
    for space in "\t\n\x0b\x0c\r":
        text = F.replace(text, F.lit(space), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def symbol_count(text: Column, symbols: str = SYMBOLS) -> Column:
    """Characters that are rare in prose and common in markup and tables."""
    return F.regexp_count(text, F.lit(f"[{symbols}]")).cast("long")


def duplicate_lines(text: Column) -> Column:
    """Lines with a word that repeat an earlier line of the text."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{SPACE}]"))
    return _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long")


def _windows(tokens: Column) -> Column:
    """A 64-bit hash of every window of eight words, from hashes of two and four."""
    def widen(hashes: Column, by: int) -> Column:
        return _let(hashes, lambda h: F.zip_with(h, F.slice(h, by + 1, F.size(h)), lambda a, b: F.xxhash64(a, b)))

    single = F.transform(tokens, lambda w: F.xxhash64(w))
    return F.slice(widen(widen(widen(single, 1), 2), 4), F.lit(1), F.size(tokens) - (WINDOW - 1))


def repeated_words(tokens: Column) -> Column:
    """Words inside windows of eight words that the text holds twice or more.

    Windows are compared by hash.  Only texts in which a hash repeats are
    sorted to find where; each repeated window then adds the words that no
    earlier repeated window covers.
    """
    def covered(hashes: Column) -> Column:
        placed = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        starts = _let(placed, lambda x: F.filter(
            F.transform(x, lambda e, k: F.when(
                (F.get(x, k - 1)["h"] == e["h"]) | (F.get(x, k + 1)["h"] == e["h"]), e["i"])),
            lambda i: i.isNotNull()))
        start = F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).cast("long").alias("words"))
        return F.aggregate(
            F.array_sort(starts), start,
            lambda a, i: F.struct(i.alias("last"), (a["words"] + F.least(F.lit(WINDOW), i - a["last"])).alias("words")),
            lambda a: a["words"])

    repeated = _let(_windows(tokens),
                    lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h)))
    return F.when(F.size(tokens) < WINDOW, 0).otherwise(repeated).cast("long")


def stutters(tokens: Column) -> Column:
    """Words that are followed by themselves."""
    return F.size(F.filter(F.zip_with(tokens, F.slice(tokens, F.lit(2), F.size(tokens)), lambda a, b: a == b),
                           lambda same: same))


class Rule(NamedTuple):
    """A named test of a text and its words; documents for which it holds are rejected."""

    name: str
    rejects: Callable[[Column, Column], Column]


RULES = (
    Rule("too short", lambda text, w: F.size(w) < 20),
    Rule("repeated passages", lambda text, w: repeated_words(w) * 100 > F.size(w) * 30),
    Rule("symbols", lambda text, w: symbol_count(text, SYMBOLS + "!?") * 5 > F.size(w) * 2),
    Rule("stuttering", lambda text, w: stutters(w) * 5 > F.size(w)),
    Rule("repeated lines", lambda text, w: duplicate_lines(text) * 2 > F.size(F.split(text, "\n"))),
)


def order_rules(docs: DataFrame, rules=RULES, text_col: str = "text", rows: int = SAMPLE_ROWS) -> list[Rule]:
    """Order rules by the documents that each rejects per second of work.

    Cost and rejection rate are measured on a random sample of about ``rows``
    rows.  The order changes how much work is done, never which documents pass.
    """
    total = docs.count()
    if not total:
        return list(rules)
    text = F.coalesce(text_col, F.lit("")).alias("text")
    sample = (docs.select(text).sample(min(1.0, rows / total), seed=7)
              .withColumn("words", words(F.col("text"))).persist())
    try:
        seen, gains = max(1, sample.count()), {}
        for rule in rules:
            began = time.perf_counter()
            rejected = sample.where(rule.rejects(F.col("text"), F.col("words"))).count()
            gains[rule.name] = (rejected / seen) / (time.perf_counter() - began)
    finally:
        sample.unpersist()
    return sorted(rules, key=lambda r: -gains[r.name])


def first_failure(text: Column, tokens: Column, rules) -> Column:
    """The name of the first rule that rejects the text, else NULL; later rules are not evaluated."""
    failed = F.when(rules[0].rejects(text, tokens), rules[0].name)
    for rule in rules[1:]:
        failed = failed.when(rule.rejects(text, tokens), rule.name)
    return failed


def keep_good_documents(docs: DataFrame, rules=RULES, text_col: str = "text") -> DataFrame:
    """Documents that no rule rejects, with all columns.  NULL counts as an empty text."""
    text = F.coalesce(text_col, F.lit(""))
    failed = _let(words(text), lambda w: first_failure(text, w, order_rules(docs, rules, text_col)))
    return docs.where(failed.isNull())


def quality_report(docs: DataFrame, rules=RULES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Figures and verdict for every document.

    Returns the id, ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed`` (too short, or over 30% of the words in
    repeated windows) and ``kept``.  The figures decide the first two rules;
    the cascade of the others runs only for texts that pass those.  NULL counts
    as an empty text, which is too short.
    """
    settled = {"too short", "repeated passages"}
    others = order_rules(docs, [r for r in rules if r.name not in settled], text_col)
    text, tokens = F.col("text"), F.col("words")
    figures = (docs.select(F.col(id_col), F.coalesce(text_col, F.lit("")).alias("text"))
               .withColumn("words", words(text))
               .select(id_col, "text", "words", F.size(tokens).cast("long").alias("n_words"),
                       F.length(F.array_join(tokens, "")).cast("long").alias("word_chars"),
                       symbol_count(text).alias("n_symbols"), duplicate_lines(text).alias("n_dup_lines"),
                       repeated_words(tokens).alias("n_repeat_words")))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    verdict = F.when(F.col("base_failed"), False)
    if others:
        verdict = verdict.otherwise(first_failure(text, tokens, others).isNull())
    return (figures.withColumn("base_failed", failed).withColumn("kept", verdict)
            .drop("text", "words"))


def quality_report_job(spark: SparkSession, tables: str) -> DataFrame:
    """Quality figures and verdicts of all documents."""
    return quality_report(read_table(spark, tables, "documents", ["doc_id", "text"]))
