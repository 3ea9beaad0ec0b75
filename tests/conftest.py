"""Shared fixtures: one local session and DuckDB comparisons over the tables."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest

from schoolscope.session import build_session

TABLES = ["listing_pages", "review_pages", "raw_schools", "raw_reviews", "staged_schools",
          "staged_reviews", "stage_files", "gazetteer", "lexicon", "city_lines"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def tables_dir(name: str = "sf0.01") -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="schoolscope-test-")
    session = build_session("local[4]", "schoolscope-tests", 8, {
        "spark.sql.warehouse.dir": os.path.join(work, "warehouse"),
        "spark.checkpoint.dir": os.path.join(work, "checkpoints"),
        "spark.driver.memory": "4g",
    })
    yield session
    session.stop()


def duck(sql: str, folder: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return ("~null",)
    if isinstance(v, float):
        if math.isnan(v):
            return ("~null",)
        if v.is_integer():
            return ("f", v)
        if abs(v) < 1e-12:
            return ("f", 0.0)
        return ("f", float(f"{v:.9g}"))
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return ("a", tuple(_norm(x) for x in v))
    if isinstance(v, pd.Timestamp) or hasattr(v, "isoformat"):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ("t", ts.isoformat())
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("f", float(v))
    return ("s", str(v))


def rows_of(pdf: pd.DataFrame) -> list:
    out = []
    for rec in pdf.itertuples(index=False, name=None):
        out.append(tuple(_norm(None if (not isinstance(x, (list, tuple)) and not hasattr(x, "tolist")
                                        and pd.isna(x)) else x) for x in rec))
    return sorted(out, key=repr)


def assert_same_rows(actual, expected: pd.DataFrame, columns: list[str] | None = None):
    """Order-insensitive comparison of a Spark result with a pandas frame."""
    pdf = actual.toPandas() if hasattr(actual, "toPandas") else actual
    cols = columns or list(pdf.columns)
    assert list(pdf.columns) == list(expected.columns) or columns, (list(pdf.columns), list(expected.columns))
    a, e = rows_of(pdf[cols]), rows_of(expected[cols])
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    for x, y in zip(a, e):
        assert x == y, f"\n{x}\n!=\n{y}"
