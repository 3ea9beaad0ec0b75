"""Personal data in texts: patterns propose, checksums confirm, context adjusts the score."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from schoolscope.sources.tables import read_table

#: Characters before a span in which context words count, or a span of the same kind that has context.
CONTEXT_CHARS = 60
#: What a context word adds to a span's score.
CONTEXT_GAIN = 0.4
#: Score from which spans of the kinds beyond the base are reported.
LEAST_SCORE = 0.6


def luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn checksum."""
    def add(total: Column, place: Column) -> Column:
        digit = F.substring(digits, F.length(digits) - place, F.lit(1)).cast("int")
        double = digit * 2 - F.when(digit > 4, 9).otherwise(0)
        return total + F.when(place % 2 == 1, double).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), add) % 10 == 0


def mod97(number: Column) -> Column:
    """Whether an account number (letters and digits) passes the mod-97 checksum."""
    turned = F.concat(F.substring(number, F.lit(5), F.length(number)), F.substring(number, 1, 4))

    def add(rest: Column, char: Column) -> Column:
        code = F.ascii(char)
        return F.when(code < 65, rest * 10 + code - 48).otherwise(rest * 100 + code - 55) % 97

    return F.aggregate(F.split(turned, ""), F.lit(0), lambda r, c: F.when(c == "", r).otherwise(add(r, c))) == 1


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


class Kind(NamedTuple):
    """A kind of personal data.

    ``pattern`` must find each longest match without going back over long
    runs; ``valid`` confirms a match; ``score`` is what a confirmed match
    counts without ``context``, a pattern of words that raise it.
    """

    name: str
    pattern: str
    valid: Callable[[Column], Column]
    score: float
    context: str


#: Countries by the length of their account numbers.
IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK FI FK FO NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HU LB NI PL SV",
    29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU"}


def _iban_pattern() -> str:
    """Account numbers in groups of four, as long as their country's are; of other countries, the longest."""
    forms = []
    for length, countries in IBAN_COUNTRIES.items():
        groups, rest = divmod(length - 4, 4)
        last = rf"\x20?[A-Z0-9]{{{rest}}}" if rest else ""
        forms.append(rf"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?:\x20?[A-Z0-9]{{4}}){{{groups}}}{last}")
    known = "|".join(IBAN_COUNTRIES.values()).replace(" ", "|")
    forms.append(rf"(?!{known})[A-Z]{{2}}[0-9]{{2}}(?:\x20?[A-Z0-9]{{4}}){{2,7}}(?:\x20?[A-Z0-9]{{1,3}})?")
    # The first look ahead spares most places the search through the countries.
    return rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{'|'.join(forms)})(?![A-Za-z0-9])"


BASE_KINDS = (
    # An address starts where its run of characters does, or right after the last match.
    Kind("email", r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         lambda m: F.lit(True), 0.9, "mail|contact|write"),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
         lambda m: m.rlike(r"^(?:0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])(?:\.|$)){4}$"), 0.6, "address|host|server"),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++",
         lambda m: F.when(F.length(_digits(m)).between(16, 19), luhn(_digits(m))).otherwise(False), 0.8, "card|visa|pay"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]",
         lambda m: F.length(_digits(m)).between(8, 15), 0.7, "phone|call|tel|mobile"),
)
MORE_KINDS = (
    Kind("iban", _iban_pattern(),
         lambda m: mod97(F.replace(m, F.lit(" "), F.lit(""))), 0.8, "iban|account|bank|transfer"),
    Kind("ssn", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
         lambda m: ~m.rlike("^(?:000|666|9)|-00-|-0000$"), 0.3, "ssn|social security|tax id"),
)

_SPANS = "array<struct<kind:string,start:int,end:int,score:double>>"


def find_spans(text: Column, kind: Kind) -> Column:
    """Confirmed spans of one kind in code points, end exclusive, in text order.

    Positions follow from the lengths of the matches and of the pieces
    between them.  Context reaches back over earlier matches, and through a
    list or table whose spans lie no further apart.
    """
    reach = F.lit(CONTEXT_CHARS)
    matches = F.regexp_extract_all(text, F.lit(kind.pattern), 0)
    gaps = F.split(text, kind.pattern, -1)
    # A piece is the text before a match; the last one has no match after it.
    parts = F.zip_with(matches, F.slice(gaps, F.lit(1), F.size(matches)), lambda m, g: F.struct(
        F.length(g).alias("gap"), F.length(m).alias("size"), kind.valid(m).alias("valid"),
        F.right(g, reach).alias("before"), F.right(m, reach).alias("end")))
    none = F.array().cast(_SPANS)
    # What the next match needs of those before: where they end, the text there, and the last span if context confirmed it.
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("tail"), F.lit(None).cast("int").alias("told_end"), none.alias("spans"))

    def add(a: Column, p: Column) -> Column:
        begin = a["at"] + p["gap"]
        before = F.right(F.concat(a["tail"], p["before"]), reach)
        told = F.lower(before).rlike(kind.context) | F.coalesce(begin - a["told_end"] <= CONTEXT_CHARS, F.lit(False))
        end = begin + p["size"]
        span = F.struct(F.lit(kind.name).alias("kind"), begin.alias("start"), end.alias("end"),
                        (F.lit(kind.score) + F.when(told, CONTEXT_GAIN).otherwise(0.0)).alias("score"))
        return F.struct(end.alias("at"), F.right(F.concat(before, p["end"]), reach).alias("tail"),
                        F.when(p["valid"], F.when(told, end)).otherwise(a["told_end"]).alias("told_end"),
                        F.when(p["valid"], F.concat(a["spans"], F.array(span))).otherwise(a["spans"]).alias("spans"))

    def add_block(a: Column, block: Column) -> Column:
        before = F.struct(a["at"].alias("at"), a["tail"].alias("tail"), a["told_end"].alias("told_end"), none.alias("spans"))
        return F.aggregate(block, before, add, lambda x: F.struct(
            x["at"].alias("at"), x["tail"].alias("tail"), x["told_end"].alias("told_end"),
            F.concat(a["spans"], F.array(x["spans"])).alias("spans")))

    first = F.struct(start["at"].alias("at"), start["tail"].alias("tail"), start["told_end"].alias("told_end"),
                     F.array().cast(f"array<{_SPANS}>").alias("spans"))

    def place_all(parts: Column) -> Column:
        # Adding to an array copies it, so spans are added to short ones, as many as each has matches.
        width = F.ceil(F.sqrt(F.size(parts))).cast("int")
        blocks = F.transform(F.sequence(F.lit(1), F.size(parts), width), lambda i: F.slice(parts, i, width))
        return F.aggregate(blocks, first, add_block, lambda a: F.flatten(a["spans"]))

    # The array around the parts has them computed once, not for every use.
    return F.when(text.rlike(kind.pattern), F.get(F.transform(F.array(parts), place_all), F.lit(0))).otherwise(none)


def span_list(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_kind(spans: str | Column, kind: str) -> Column:
    """How many of the spans are of one kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Personal data in the whole text of every document.

    Returns the id, ``base`` (spans of e-mail and IP addresses, payment cards
    and phone numbers, in that order and then by position) and ``more``
    (account and social security numbers with enough score).  Spans have a
    kind, start, end and score.  NULL and empty texts have none.
    """
    text = F.col("text")
    found = docs.select(F.col(id_col), F.coalesce(text_col, F.lit("")).alias("text")).select(
        id_col, F.concat(*[find_spans(text, k) for k in BASE_KINDS]).alias("base"),
        F.concat(*[find_spans(text, k) for k in MORE_KINDS]).alias("more"))
    return found.withColumn("more", F.filter("more", lambda s: s["score"] >= LEAST_SCORE))


def personal_data_job(spark: SparkSession, tables: str) -> DataFrame:
    """Counts and positions of personal data in all documents."""
    found = find_personal_data(read_table(spark, tables, "documents", ["doc_id", "text"]))
    counts = [count_kind("base", k.name).alias(f"n_{k.name}") for k in BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(span_list(F.col("base")), 256).alias("base_sha256"),
                        span_list(F.concat("base", "more")).alias("spans"))
