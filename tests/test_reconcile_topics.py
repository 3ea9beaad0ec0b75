import datetime as dt

from schoolscope.operators.reconcile import reconcile_school_stage
from schoolscope.operators.topics import topic_sentiment
from schoolscope.schemas import RAW_SCHOOLS


def test_schools_that_differ_between_run_and_stage(spark):
    def raw(name, address, rating, batch="b2", day=2):
        row = dict.fromkeys(RAW_SCHOOLS.fieldNames())
        return tuple((row | {"school_name": name, "address": address, "gs_rating": rating, "batch_id": batch,
                             "extracted_at": dt.datetime(2024, 1, day)}).values())

    run = spark.createDataFrame([
        raw("Same", "1 A St", " 8/10"), raw("Same", "1 A St", "8"), raw("Changed", None, "NR"),
        raw("Missing", "2 B St", "5/10"), raw("Old", "3 C St", "5/10", "b1", 1)], RAW_SCHOOLS)
    stage = spark.createDataFrame(
        [("Same", "1 A St", 8.0), ("Changed", None, 4.0), ("Changed", None, None), ("Extra", "4 D St", 1.0)],
        "school_name string, address string, gso_rating double")
    stage = stage.selectExpr("*", *[f"cast(null as double) {c}" for c in
                                    ("academic_progress", "test_scores", "equity_scores", "star_rating")])
    assert {tuple(r) for r in reconcile_school_stage(run, stage)
            .selectExpr("school_name", "address", "status", "concat_ws(',', differences)", "run_rows", "stage_rows")
            .collect()} == {
        ("Changed", None, "changed", "gso_rating", 1, 2), ("Missing", "2 B St", "missing", "", 1, 0),
        ("Extra", "4 D St", "extra", "", 0, 1)}


def test_sentences_count_for_each_topic_they_mention(spark):
    lexicon = spark.createDataFrame([("great", 0.8, 0.5), ("bad", -0.6, 0.5)],
                                    "token string, polarity double, subjectivity double")
    # Made-up reviews.
    reviews = spark.createDataFrame(
        [("A", None, "Great TEACHERS and great staff! Bad food. The staff... bad staff?"),
         ("A", None, "The teachers."), ("A", None, None), ("B", "x", "Bad teacher."), ("B", "x", "")],
        "school_name string, address string, review string")
    found = {(r.school_name, r.address, r.topic): (r.mentions, round(r.mean_polarity, 9), r.praised, r.criticised)
             for r in topic_sentiment(reviews, lexicon).collect()}
    assert found == {("A", None, "teachers"): (2, 0.4, 1, 0), ("A", None, "staff"): (3, round(0.2 / 3, 9), 1, 1)}
