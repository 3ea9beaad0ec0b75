import os

from pyspark.sql import functions as F

from schoolscope.sources import dashboard_csv as d
from schoolscope.sources.tables import read_table
from tests.conftest import assert_same_rows, tables_dir


def test_file_gives_back_the_located_stage(spark):
    schools = read_table(spark, tables_dir("odd"), "staged_schools")
    texts = ["school_name", "address", "city", "score_category"]
    expected = (schools.where("latitude is not null and longitude is not null and not isnan(latitude) and not isnan(longitude)")
                .withColumns({c: F.nullif(F.col(c), F.lit("")) for c in texts})
                .withColumns({f: F.coalesce(f, F.lit(True)) for f in d.FLAGS}).select(*d.COLUMNS))
    assert_same_rows(d.load_dashboard_file_job(spark, tables_dir("odd")), expected.toPandas())


def test_awkward_fields_survive(spark, tmp_path):
    # Made-up texts that CSV readers tend to change.
    names = [' a, "b" ', "x\ny", "x\r\ny", "007", "NA", "NaN", "\\", 'end\\"', "é 学", "", None, "#1", '"']
    rows = [(n, ["k, 'l'", '"m"'] if i % 2 else [], 0.1 * i if i else float("nan"), 1.0) for i, n in enumerate(names)]
    df = spark.createDataFrame(rows, "school_name string, school_types array<string>, test_scores double, latitude double")
    for c in d.COLUMNS:
        if c not in df.columns:
            df = df.withColumn(c, F.lit(None).cast("boolean" if c in d.FLAGS else "double" if c in d.NUMBERS else "string"))
    path = os.path.join(tmp_path, "file")
    d.write_dashboard_csv(df, path)
    found = {(r.school_name, tuple(r.school_types), r.test_scores) for r in d.read_dashboard_csv(spark, path).collect()}
    assert found == {(n or None, tuple(t), s if i else None) for i, (n, t, s, _) in enumerate(rows)}
