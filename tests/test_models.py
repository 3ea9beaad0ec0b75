from schoolscope.plans.mart import build_school_mart_job


def test_school_id_examples(spark):
    from pyspark.sql import functions as F
    from schoolscope.functions import school_id
    df = spark.createDataFrame([("Oak Elementary", "1 Oak St"), ("a-b", "c"), ("a", "b-c"),
                                ("x", None)], "school_name string, address string")
    ids = [r[0] for r in df.select(school_id()).collect()]
    assert ids[0] == "d0e6b07416feb8ae49ba4b00f4dadfde"
    assert ids[1] == ids[2] == "7b193b3d33184464106f41ddf733783b"
    assert ids[3] is None
    assert df.select(F.lit(1)).count() == 4
