import datetime as dt

import pytest
from comparison import assert_same
from pyspark.sql import Row

from learnlytics.operators import features as feat
from learnlytics.plans import features as fp

CASES = [
    ("current_enrolments_job", "CURRENT_ENROLMENTS_SQL"),
    ("null_non_finite_job", "NULL_NON_FINITE_SQL"),
    ("map_completion_label_job", "MAP_COMPLETION_LABEL_SQL"),
    ("repair_label_job", "REPAIR_LABEL_SQL"),
    ("parse_enrolment_date_job", "PARSE_ENROLMENT_DATE_SQL"),
    ("calendar_features_job", "CALENDAR_FEATURES_SQL"),
    ("days_since_enrolment_job", "DAYS_SINCE_ENROLMENT_SQL"),
    ("engagement_features_job", "ENGAGEMENT_FEATURES_SQL"),
    ("resource_features_job", "RESOURCE_FEATURES_SQL"),
    ("interaction_features_job", "INTERACTION_FEATURES_SQL"),
]


@pytest.mark.parametrize("job,sql", CASES)
def test_feature_jobs_match_sql(spark, sf001, job, sql):
    assert_same(getattr(fp, job)(spark, sf001), sf001, getattr(fp, sql))


@pytest.mark.parametrize("job,sql", CASES[:3])
def test_feature_jobs_on_odd_rows(spark, odd, job, sql):
    assert_same(getattr(fp, job)(spark, odd), odd, getattr(fp, sql))


def test_current_is_idempotent(spark, sf001):
    cur = fp.current_enrolments_job(spark, sf001)
    again = fp.current_enrolments(cur.unionByName(cur.limit(50)))
    assert cur.count() == again.count() == cur.select("Student_ID").distinct().count()
    assert cur.exceptAll(again).count() == 0


def test_derived_equals_separate_queries(spark, sf001):
    derived = fp.derived_features_job(spark, sf001)
    parts = (
        fp.calendar_features_job(spark, sf001)
        .join(fp.days_since_enrolment_job(spark, sf001).drop("anchor"), "Student_ID")
        .join(fp.engagement_features_job(spark, sf001), "Student_ID")
        .join(fp.resource_features_job(spark, sf001), "Student_ID")
        .join(fp.interaction_features_job(spark, sf001), "Student_ID")
    )
    assert derived.count() == parts.count()
    assert derived.exceptAll(parts.select(*derived.columns)).count() == 0
    mins = derived.agg({"Days_Since_Enrollment": "min"}).first()[0]
    assert mins == 0


def test_date_and_ratio_edge_cases(spark):
    # Made-up rows for the test: valid, unpadded, impossible, token and missing dates.
    rows = [
        Row(Enrollment_Date="01-01-2024", Time_Spent_Hours=6.0, Login_Frequency=0, Assignments_Submitted=0, Assignments_Missed=0),
        Row(Enrollment_Date="7-1-2024", Time_Spent_Hours=6.0, Login_Frequency=None, Assignments_Submitted=1, Assignments_Missed=1),
        Row(Enrollment_Date="31-02-2023", Time_Spent_Hours=float("inf"), Login_Frequency=2, Assignments_Submitted=None, Assignments_Missed=1),
        Row(Enrollment_Date="NA", Time_Spent_Hours=float("nan"), Login_Frequency=2, Assignments_Submitted=3, Assignments_Missed=1),
        Row(Enrollment_Date=None, Time_Spent_Hours=4.0, Login_Frequency=2, Assignments_Submitted=3, Assignments_Missed=1),
        Row(Enrollment_Date="2024-03-15", Time_Spent_Hours=4.0, Login_Frequency=2, Assignments_Submitted=3, Assignments_Missed=1),
    ]
    df = spark.createDataFrame(rows)
    out = feat.with_calendar(feat.with_parsed_date(df)).select(
        "enrollment_date", "status", "Enrollment_DayOfWeek",
        feat.fx.guarded_ratio("Time_Spent_Hours", "Login_Frequency").alias("hps"),
        feat.fx.completion_rate("Assignments_Submitted", "Assignments_Missed").alias("acr"),
    ).collect()
    assert [r["status"] for r in out] == ["ok", "ok", "invalid", "missing", "missing", "invalid"]
    assert out[0]["enrollment_date"] == dt.date(2024, 1, 1) and out[0]["Enrollment_DayOfWeek"] == 0
    assert out[1]["Enrollment_DayOfWeek"] == 6
    assert [r["hps"] for r in out] == [6.0, None, None, None, 2.0, 2.0]
    assert [r["acr"] for r in out] == [None, 50.0, None, 75.0, 75.0, 75.0]


def test_repair_label_applies_only_with_one_class(spark):
    df = spark.createDataFrame(
        [("a", 0, 80.0), ("b", 0, 60.0), ("c", None, 90.0), ("d", 0, float("nan"))],
        "Student_ID string, label int, Quiz_Score_Avg double",
    )
    out = {r["Student_ID"]: (r["label"], r["repaired"]) for r in feat.repair_label(df).collect()}
    assert out == {"a": (1, True), "b": (0, True), "c": (1, True), "d": (0, True)}
    two = spark.createDataFrame([("a", 0, 80.0), ("b", 1, 60.0)], "Student_ID string, label int, Quiz_Score_Avg double")
    assert {r["label"] for r in feat.repair_label(two).collect()} == {0, 1}


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_course_outcomes_match_sql(spark, request, data):
    d = request.getfixturevalue(data)
    assert_same(fp.course_outcomes_job(spark, d), d, fp.COURSE_OUTCOMES_SQL)
