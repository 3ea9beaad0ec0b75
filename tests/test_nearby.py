"""Nearest schools against a comparison of all pairs."""

import math
import random

import pytest
from pyspark.sql import functions as F

from schoolscope.operators import nearby
from schoolscope.sources.tables import read_table
from tests.conftest import tables_dir

COLUMNS = ("school_name string, address string, latitude double, longitude double, composite_score double, "
           "is_prek boolean, is_elementary boolean, is_middle boolean, is_high boolean")


def slow_nearby(rows, k):
    schools = {}
    for name, address, lat, lon, score, *flags in rows:
        if name is None or address is None:
            continue
        s = schools.setdefault((name, address), {"at": [], "score": [], "levels": set()})
        s["levels"] |= {i for i, f in enumerate(flags) if f is None or f}
        s["score"] += [score] if score is not None else []
        if lat is not None and lon is not None and -90 <= lat <= 90 and -180 <= lon <= 180:
            s["at"].append((lat, lon))
    schools = {key: s for key, s in schools.items() if s["at"]}

    def metres(a, b):
        (p, q), (r, s) = [(math.radians(x), math.radians(y)) for x, y in (min(a["at"]), min(b["at"]))]
        h = math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2
        return math.floor(2 * 6371000 * math.asin(math.sqrt(min(1, h))) + 0.5)
    found = set()
    for key, s in schools.items():
        far = sorted((metres(s, o), other) for other, o in schools.items() if other != key and s["levels"] & o["levels"])
        for d, other in far:
            rank = 1 + sum(x < d for x, _ in far)
            if rank <= k:
                found.add((*key, max(s["score"], default=None), *other, max(schools[other]["score"], default=None), d, rank))
    return found


@pytest.mark.parametrize("k", [1, 5])
def test_equals_all_pairs_anywhere_on_earth(spark, k):
    rng = random.Random(k)
    centres = [(90, 0), (-90, 10), (0, 180), (0, -180), (60, 179.999), (37.7, -122.4), (37.7, -122.4)]
    rows = [("pole", "a", 90.0, 77.0, None, *[None] * 4), ("pole", "b", 90.0, -20.0, 1.0, *[None] * 4),
            ("lost", "a", 91.0, 0.0, 1.0, *[True] * 4), (None, "a", 1.0, 1.0, 1.0, *[True] * 4),
            ("no level", "a", 37.7, -122.4, 1.0, *[False] * 4), ("nowhere", "a", None, 1.0, 1.0, *[True] * 4)]
    for i in range(260):
        lat, lon = rng.choice(centres)
        spread = 10 ** rng.uniform(-4, 1.5)
        lat = max(-90.0, min(90.0, lat + rng.uniform(-spread, spread)))
        lon = (lon + rng.uniform(-spread, spread) + 180) % 360 - 180
        rows.append((f"s{i}", "street", lat, lon, rng.choice([None, rng.random()]), *[rng.random() < p for p in (0.01, 0.6, 0.3, 0.2)]))
    rows += [(*r[:2], r[2], r[3], 0.5, *[False] * 4) for r in rows[:40]]
    found = [tuple(r) for r in nearby.nearby_schools(spark.createDataFrame(rows, COLUMNS), k).collect()]
    assert len(found) == len(set(found)) and set(found) == slow_nearby(rows, k)


def test_stored_schools_equal_all_pairs(spark):
    schools = read_table(spark, tables_dir("odd"), "staged_schools").select(*[c.split()[0] for c in COLUMNS.split(", ")])
    found = [tuple(r) for r in nearby.nearby_schools(schools).collect()]
    assert found and set(found) == slow_nearby([tuple(r) for r in schools.collect()], 5)
    assert nearby.nearby_schools(schools.limit(0)).count() == 0


def test_crowded_city_compares_few_pairs(spark, monkeypatch):
    """Schools made up for the test: 1,500 in one square kilometre meet only their surroundings."""
    rng = random.Random(3)
    rows = [(f"s{i}", "street", 37.7 + rng.random() / 110, -122.4 + rng.random() / 90, None, False, False, True, False) for i in range(1500)]
    compared = spark.sparkContext.accumulator(0)
    measure = nearby.distance_m

    def counted(*at):
        seen = F.udf(lambda x: compared.add(1) or x, "double")
        return measure(seen(at[0]), *at[1:])
    monkeypatch.setattr(nearby, "distance_m", counted)
    assert nearby.nearby_schools(spark.createDataFrame(rows, COLUMNS)).count() >= 7500
    assert compared.value < 300 * len(rows)
