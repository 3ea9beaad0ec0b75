"""Tolerant geocoding, stored totals, the name index and telling phrases against plain computations."""

import math
import random
import re
from collections import Counter, defaultdict
from itertools import product

import pytest
from pyspark.sql import functions as F

from schoolscope.operators import dashboard, fuzzy_places, kpi_cube, name_search, phrases
from schoolscope.sources.tables import read_table
from tests.conftest import assert_same_rows, tables_dir


def slow_edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_close_texts_equal_all_pairs(spark):
    """Texts over few letters, so that many are close; recall is complete."""
    rng = random.Random(6)
    words = {"", "a", "1", "é1", *("".join(rng.choice("ab é12") for _ in range(rng.randrange(13))) for _ in range(400))}
    texts, queries = sorted(words)[::2], sorted(words)[1::2]

    def house(text):
        return (re.findall("[0-9]+", text) or [""])[0]
    expected = {(q, t, slow_edits(q, t)) for q in queries for t in texts if house(q) == house(t) and slow_edits(q, t) <= 2}
    frames = [spark.createDataFrame([(x,) for x in xs], f"{name} string") for name, xs in (("query", queries), ("text", texts))]
    found = [tuple(r) for r in fuzzy_places.close_texts(*frames).select("query", "text", "edits").collect()]
    assert len(found) == len(expected) and set(found) == expected


def test_parts_are_not_broadcast(spark):
    """A query has dozens of parts, so tables that look small must not be collected on the driver."""
    frames = [spark.range(1000).selectExpr(f"concat(id, ' street') AS {name}") for name in ("query", "text")]
    found = fuzzy_places.close_texts(*frames)
    assert found.count() == 1000
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_best_place_wins(spark):
    places = spark.createDataFrame([(4, " 12 Oak Street ", 1.0, 1.0, 0.5), (3, "12 OAK STREET", 2.0, 2.0, 0.5), (2, "12 oak street", 3.0, 3.0, 0.1),
                                    (1, "12 oak stret", 4.0, 4.0, 0.1), (5, "13 oak street", 5.0, 5.0, 0.9)],
                                   "place_id long, address string, latitude double, longitude double, importance double")
    asked = spark.createDataFrame([("12 oak streeet",), ("12 oak stret",), ("13 elm",), (None,)], "query string")
    found = {r.query: (r.place_id, r.edits) for r in fuzzy_places.geocode_tolerant(asked, places).collect()}
    assert found == {"12 oak streeet": (3, 1), "12 oak stret": (1, 0), "13 elm": (None, None), None: (None, None)}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_totals_answer_every_filter(spark, folder):
    schools = read_table(spark, tables_dir(folder), "staged_schools")
    board, totals = dashboard.Dashboard(schools), kpi_cube.school_totals(schools).cache()
    city = schools.groupBy("city").count().where("city IS NOT NULL").orderBy(F.desc("count"), "city").first().city
    cube = {tuple(r)[:5]: tuple(r)[5:] for r in kpi_cube.kpi_cube(totals).collect()}
    for setting in product(["All", city], ["All", "Average"], ["All", "High"], ["All", "Private"], [True, False]):
        filters = dashboard.Filters("", (setting[0],), setting[1], (setting[2],), (setting[3],), setting[4])
        rows, figures = board.filtered(filters).count(), board.kpis(filters).first()
        assert cube.get(setting) == ((rows, *figures) if rows else None)
    several = dashboard.Filters(cities=(city, "nowhere"), grades=("High", "Middle"), sectors=("Private", "Public Charter"))
    for filters in (several, dashboard.Filters(), dashboard.Filters(cities=())):
        assert kpi_cube.kpis_from_totals(totals, filters).collect() == board.kpis(filters).collect()


def test_index_answers_searches_like_the_dashboard(spark):
    schools = read_table(spark, tables_dir("odd"), "staged_schools")
    names, grams = name_search.store_index(schools)
    board = dashboard.Dashboard(schools)
    for search in ("School", "ool", "él", "a", "^[A-M].*(School|Academy)$", "Nowhere at all", "San "):
        expected = board.filtered(dashboard.Filters(search=search)).groupBy("school_name").agg(F.count("*").alias("school_rows"))
        assert_same_rows(name_search.find_names(names, grams, search), expected.toPandas())
    known = {r.school_name: r.school_rows for r in names.collect()}
    found = {(r.search, r.school_name): r.school_rows for r in name_search.school_name_search_job(spark, tables_dir("odd")).collect()}
    words = {w for n in known for w in re.findall(r"[^\W\d_]{3,}", n.lower())}
    assert found == {(w, n): known[n] for w in words for n in known if w in n.lower()}


def test_phrases_equal_plain_counts(spark):
    rows = [tuple(r) for r in read_table(spark, tables_dir("sf0.001"), "staged_reviews").select("school_name", "address", "review").collect()]
    counts, texts = defaultdict(Counter), defaultdict(Counter)
    for name, address, review in {r for r in rows if r[2] is not None}:
        found = []
        for sentence in re.split(r"[.!?]+", review):
            words = re.findall(r"[^\W\d_]+", sentence.lower())
            found += [f"{a} {b}" for a, b in zip(words, words[1:])]
        counts[name, address].update(found)
        texts[name, address].update(set(found))
    total, overall = sum(sum(c.values()) for c in counts.values()), sum(counts.values(), Counter())
    expected = {}
    for school, own in counts.items():
        r, scores = sum(own.values()), {}
        for phrase, o in own.items():
            c = overall[phrase]
            cells = [(o, r, c), (r - o, r, total - c), (c - o, total - r, c), (total - r - c + o, total - r, total - c)]
            if o * total > r * c and texts[school][phrase] > 1:
                scores[phrase] = 2 * sum(x * math.log(x * total / (y * z)) for x, y, z in cells if x)
        best = sorted(scores.values(), reverse=True)[:10]
        expected |= {(*school, p): (own[p], s) for p, s in scores.items() if s >= best[-1] - 1e-7}
    found = {tuple(r)[:3]: tuple(r)[3:] for r in phrases.telling_phrases_job(spark, tables_dir("sf0.001")).collect()}
    assert found and found.keys() == expected.keys()
    assert all(found[k][0] == n and found[k][1] == pytest.approx(s, abs=2e-6) for k, (n, s) in expected.items())
