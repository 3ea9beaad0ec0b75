"""Repaired review stages and the school directory on small hand-written tables and by plain Python."""

from collections import defaultdict

from pyspark.sql import functions as F

from schoolscope.operators import directory, repair
from schoolscope.operators.entities import school_entities
from schoolscope.schemas import STAGED_REVIEWS
from schoolscope.sources.tables import read_table
from tests.conftest import tables_dir


def test_only_unique_spellings_are_repaired(spark):
    schools = spark.createDataFrame([("Oak School", "1 Elm"), ("Oak School", "1 Elm"), ("Fir School", "2 Elm"), ("FIR school", "2 Elm"),
                                     ("École", "3 Elm"), (None, "4 Elm")], "school_name string, address string")
    keys = [("Oak School", "1 Elm"), (" oak SCHOOL\n", "1 elm"), ("fir school", "2 elm"), ("FIR school", "2 Elm"), ("ÉCOLE", "3 Elm "),
            ("Gone", "9 Elm"), (None, "4 elm"), ("Oak School", None)]
    reviews = spark.createDataFrame([(*k, str(i), *[None] * 7) for i, k in enumerate(keys)], STAGED_REVIEWS)
    fixed = repair.repair_reviews(reviews, schools)
    found = {int(r.review): (r.school_name, r.address, r.relinked) for r in fixed.collect()}
    assert found == {i: (*k, False) for i, k in enumerate(keys)} | {1: ("Oak School", "1 Elm", True), 4: ("École", "3 Elm", True)}
    again = repair.repair_reviews(fixed.drop("relinked"), schools)
    assert again.where("relinked").count() == 0 and again.drop("relinked").exceptAll(fixed.drop("relinked")).isEmpty()


def test_repair_keeps_every_row(spark):
    out = repair.repair_review_stage_job(spark, tables_dir("odd"))
    stage = read_table(spark, tables_dir("odd"), "staged_reviews")
    kept = stage.columns[2:]
    assert out.count() == stage.count() and out.select(*kept).exceptAll(stage.select(*kept)).isEmpty()


def test_directory_equals_plain_grouping(spark):
    schools, reviews = (read_table(spark, tables_dir("odd"), f"raw_{n}") for n in ("schools", "reviews"))
    entity = {r.school_key: r.entity_id for r in school_entities(schools).collect()}

    def key(row):
        return f"{row.school_name.lower().strip()}|{(row.address or '').lower().strip()}"
    rows, texts = defaultdict(list), defaultdict(set)
    for r in schools.withColumn("at", F.unix_micros("extracted_at")).collect():
        details = tuple((r[c] is not None, (r[c] or "").encode()) for c in directory.DETAILS)
        rows[entity[key(r)]].append((r.at, details, key(r), tuple(r[c] for c in directory.DETAILS)))
    for r in reviews.collect():
        texts[entity.get(key(r))].add(r.review_text)
    expected = {e: (*max(found)[3], len({f[2] for f in found}), min(found)[0], max(found)[0], len(texts[e] - {None})) for e, found in rows.items()}
    out = directory.school_directory_job(spark, tables_dir("odd"))
    times = out.withColumns({c: F.unix_micros(c) for c in ("first_seen", "last_seen")})
    assert {r.entity_id: tuple(r)[1:] for r in times.collect()} == expected
