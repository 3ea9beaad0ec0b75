import csv
import io
import re

import duckdb

NUMBER = re.compile(r"[+-]?(\d+(\.\d*)?|\.\d+)")
TYPES = {"schools": {"double": [2, 3, 4, 5, 7, 15, 16, 17, 18, 21, 22],
                     "bool": [11, 12, 13, 14, 23, 24, 25], "list": [6]},
         "reviews": {"double": [4, 5], "bool": [], "list": []}}
WIDTH = {"schools": 26, "reviews": 10}


def _bad(stage, rec):
    if len(rec) != WIDTH[stage]:
        return True
    t = TYPES[stage]
    if any(rec[i] and not NUMBER.fullmatch(rec[i]) for i in t["double"]):
        return True
    if any(rec[i] and rec[i].lower() not in ("true", "false") for i in t["bool"]):
        return True
    return any(rec[i] and not re.fullmatch(r"\[.*\]", rec[i], re.S) for i in t["list"])


def _expected_history(folder):
    rows = duckdb.connect().execute(
        f"SELECT file_id, stage, file_name, arrived_at, body FROM '{folder}/stage_files.parquet' "
        "ORDER BY arrived_at, file_id").fetchall()
    seen, out = set(), {}
    for fid, stage, name, _, body in rows:
        recs = [r for r in csv.reader(io.StringIO(body, newline=""))][1:]
        recs = [r for r in recs if r]
        bad = sum(_bad(stage, r) for r in recs)
        status = "ignored" if name in seen else ("skipped" if bad else "loaded")
        seen.add(name)
        out[fid] = (len(recs), bad, status, len(recs) if status == "loaded" else 0)
    return out


def test_dashboard_file_names_and_types(spark, tmp_path):
    from schoolscope.sources.dashboard_csv import read_dashboard_csv
    from schoolscope.sources.tables import append_temp_view
    path = tmp_path / "schools.csv"
    # Made-up dashboard file in the display layout.
    path.write_text('School Name,City,Composite Score,lat,lon,School Types,IsHigh\n'
                    '"Oak, Elm",X,6.5,33.1,-117.2,"[\'High school\']",True\n'
                    'Pine,Y,NaN,33.2,-117.3,[],False\n', encoding="utf-8")
    df = read_dashboard_csv(spark, str(path))
    rows = {r.school_name: r for r in df.collect()}
    assert rows["Oak, Elm"].composite_score == 6.5 and rows["Oak, Elm"].school_types == ["High school"]
    assert rows["Pine"].composite_score is None and rows["Pine"].is_high is False
    append_temp_view(df, "run_rows")
    assert append_temp_view(df, "run_rows").count() == 4
