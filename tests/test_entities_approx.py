import math
from collections import defaultdict

import duckdb

from schoolscope.operators import approx, entities
from tests.conftest import tables_dir


def _brute_entities(folder):
    rows = duckdb.connect().execute(
        f"SELECT lower(regexp_replace(school_name, '^[\\s\\p{{Z}}]+|[\\s\\p{{Z}}]+$', '', 'g')) || '|' || "
        f"coalesce(lower(regexp_replace(address, '^[\\s\\p{{Z}}]+|[\\s\\p{{Z}}]+$', '', 'g')), ''), school_link "
        f"FROM '{folder}/raw_schools.parquet'").fetchall()
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_link = defaultdict(list)
    for key, link in rows:
        parent.setdefault(key, key)
        if link is not None:
            by_link[link].append(key)
    for keys in by_link.values():
        for k in keys[1:]:
            a, b = find(keys[0]), find(k)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comp = defaultdict(set)
    for k in parent:
        comp[find(k)].add(k)
    links = defaultdict(set)
    for key, link in rows:
        if link is not None:
            links[find(key)].add(link)
    out = {}
    for root, members in comp.items():
        entity = min(members)
        for k in members:
            out[k] = (entity, len(members), len(links[root]))
    return out


def test_entities_equal_union_find(spark):
    for folder in ("sf0.01", "odd"):
        got = {r.school_key: (r.entity_id, r.entity_size, r.links)
               for r in entities.school_entities_job(spark, tables_dir(folder)).collect()}
        assert got == _brute_entities(tables_dir(folder))


def test_chain_of_links_joins_transitively(spark):
    raw = spark.createDataFrame([("A", "1", "l1"), ("B", "2", "l1"), ("B", "2", "l2"),
                                 ("C", None, "l2"), ("D", "4", None)],
                                "school_name string, address string, school_link string")
    got = {r.school_key: (r.entity_id, r.entity_size, r.links)
           for r in entities.school_entities(raw).collect()}
    assert got == {"a|1": ("a|1", 3, 2), "b|2": ("a|1", 3, 2), "c|": ("a|1", 3, 2),
                   "d|4": ("d|4", 1, 0)}


def test_quantiles_within_rank_error(spark):
    for folder in ("sf0.01", "sf0.1", "odd"):
        values = defaultdict(list)
        for city, v in duckdb.connect().execute(
                f"SELECT city, composite_score FROM '{tables_dir(folder)}/staged_schools.parquet' "
                "WHERE city IS NOT NULL AND composite_score IS NOT NULL").fetchall():
            values[city].append(v)
        got = approx.rating_quantiles_approx_job(spark, tables_dir(folder)).collect()
        assert {r.city for r in got} == set(values)
        for r in got:
            vs = values[r.city]
            n = len(vs)
            assert r.n == n
            for p, v in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
                assert v in vs
                assert sum(x <= v for x in vs) >= math.ceil((p - 0.01) * n)
                assert sum(x < v for x in vs) <= math.floor((p + 0.01) * n)
