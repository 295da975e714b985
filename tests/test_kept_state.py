"""Single-step jobs keep what they fitted, and a later run with the same folder applies it to new rows."""

import pytest
from pyspark.sql import functions as F

from learnlytics.plans import features as fp
from learnlytics.plans import prepare as pp


@pytest.fixture
def later(spark, data_root, tmp_path) -> str:
    """A folder where all enrolments are dated later, graded higher and come from one unknown course."""
    rows = spark.read.parquet(f"{data_root}/sf0.001/enrolments.parquet")
    changed = {
        "Enrollment_Date": F.lit("31-12-2030"), "Project_Grade": F.lit(1000.0), "Course_ID": F.lit("C999"),
        "Course_Name": F.lit("A made-up course"),
    }
    rows.withColumns(changed).write.parquet(f"{tmp_path}/later/enrolments.parquet")
    return f"{tmp_path}/later"


def test_days_are_measured_against_the_first_anchor(spark, data_root, tmp_path, later):
    first = fp.days_since_enrolment_job(spark, f"{data_root}/sf0.001", str(tmp_path / "s")).first()
    second = fp.days_since_enrolment_job(spark, later, str(tmp_path / "s")).first()
    assert second["anchor"] == first["anchor"] and second["Days_Since_Enrollment"] < 0


def test_targets_are_scaled_by_the_first_statistics(spark, data_root, tmp_path, later):
    pp.standardize_targets_job(spark, f"{data_root}/sf0.001", str(tmp_path / "s"))
    assert pp.standardize_targets_job(spark, later, str(tmp_path / "s")).first()["Project_Grade"] > 10


def test_codes_come_from_the_first_dictionary(spark, data_root, tmp_path, later):
    first = pp.ordinal_encode_job(spark, f"{data_root}/sf0.001", str(tmp_path / "s")).orderBy("Student_ID").first()
    second = pp.ordinal_encode_job(spark, later, str(tmp_path / "s")).orderBy("Student_ID").first()
    assert first["codes"]["Course_ID"] is not None and second["codes"]["Course_ID"] is None
    assert second["codes"]["City"] == first["codes"]["City"]


def test_current_table_takes_later_deliveries_once(spark, data_root, tmp_path, later):
    data_dir, out = f"{data_root}/sf0.001", str(tmp_path / "s")
    before = fp.current_enrolments_job(spark, data_dir, out).count()
    newer = spark.read.parquet(f"{later}/enrolments.parquet").withColumn("ingested_at", F.lit("2031-01-01").cast("timestamp"))
    one = newer.dropDuplicates(["Student_ID"]).limit(1)
    one.write.parquet(f"{tmp_path}/one/enrolments.parquet")
    for _ in range(2):
        now = fp.current_enrolments_job(spark, f"{tmp_path}/one", out)
        assert now.count() == before and now.where("Course_ID = 'C999'").count() == 1


def test_date_statuses_are_counted(spark, data_root, tmp_path):
    parsed = fp.parse_enrolment_date_job(spark, f"{data_root}/sf0.001", str(tmp_path))
    counts = {r["status"]: r["count"] for r in spark.read.parquet(f"{tmp_path}/date_status").collect()}
    assert counts["invalid"] == parsed.where("status = 'invalid'").count() > 0
