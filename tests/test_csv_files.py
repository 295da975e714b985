import math
import tempfile

from learnlytics.sources.csv_files import infer_types, read_csv, read_raw_csv


def test_read_csv_nulls_quotes_and_types(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    # Made-up rows for the test: quoted commas, null tokens, infinities and a junk number.
    lines = [
        "Student_ID,Name,Login_Frequency,Time_Spent_Hours,Quiz_Score_Avg,Note",
        'STU1,"Doe, Jo",3,1.5,inf,a',
        "STU2,NA,N/A,2,NaN,#N/A",
        "STU3,,7,-inf,50,twelve",
        "STU4,Ann,12,3.25,,b",
    ]
    with open(f"{folder}/export.csv", "w") as fh:
        fh.write("\n".join(lines) + "\n")
    raw = read_raw_csv(spark, folder)
    assert infer_types(raw) == {
        "Student_ID": "string",
        "Name": "string",
        "Login_Frequency": "bigint",
        "Time_Spent_Hours": "double",
        "Quiz_Score_Avg": "double",
        "Note": "string",
    }
    rows = {r["Student_ID"]: r for r in read_csv(spark, folder).collect()}
    assert rows["STU1"]["Name"] == "Doe, Jo" and rows["STU1"]["Quiz_Score_Avg"] == math.inf
    assert rows["STU2"]["Name"] is None and rows["STU2"]["Login_Frequency"] is None and rows["STU2"]["Note"] is None
    assert rows["STU3"]["Name"] is None and rows["STU3"]["Time_Spent_Hours"] == -math.inf
    assert rows["STU4"]["Quiz_Score_Avg"] is None and rows["STU4"]["Login_Frequency"] == 12
    typed = read_csv(spark, folder, "Student_ID string, Login_Frequency bigint, Time_Spent_Hours double")
    assert dict(typed.dtypes)["Login_Frequency"] == "bigint"


def test_csv_export_feeds_preparation(spark, data_root):
    from pyspark.sql import functions as F

    from learnlytics.plans.features import current_enrolments
    from learnlytics.plans.prepare import prepare
    from learnlytics.schema import EXPORT_COLUMNS

    folder = tempfile.mkdtemp(prefix="csv-export-")
    source = spark.read.parquet(f"{data_root}/sf0.001/enrolments.parquet").select(*EXPORT_COLUMNS)
    source.coalesce(1).write.mode("overwrite").option("header", True).option("escape", '"').csv(f"{folder}/export")
    folder = f"{folder}/export"
    rows = read_csv(spark, folder).withColumn("ingested_at", F.current_timestamp())
    types = dict(rows.dtypes)
    assert types["Login_Frequency"] == "bigint" and types["Time_Spent_Hours"] == "double"
    assert types["Enrollment_Date"] == "string"
    state, prepared = prepare(current_enrolments(rows))
    assert prepared.count() > 0 and len(state.feature_order) > 23
