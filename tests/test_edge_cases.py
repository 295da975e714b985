"""Awkward inputs with results worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from learnlytics.operators.evaluate import auc_from_counts
from learnlytics.operators.history import best_epochs
from learnlytics.operators.profile import group_counts, value_counts
from learnlytics.operators.split import split_sizes
from learnlytics.plans import evaluation, features
from learnlytics.sources.csv_lines import parse_lines
from learnlytics.streaming import jobs as streaming


def test_split_sizes_of_large_tables():
    assert split_sizes(20_000_000) == (14_000_000, 3_000_000, 3_000_000)
    assert split_sizes(30_000_001) == (21_000_000, 4_500_000, 4_500_001)


def test_auc_of_billions_of_rows(spark):
    counts = spark.createDataFrame([(1, 0.2, 0, 4 * 10**9), (1, 0.8, 4 * 10**9, 0)], "run int, score double, pos long, neg long")
    assert auc_from_counts(counts, ["run"]).first()["auc_roc"] == 1.0


def test_monitor_is_a_logged_metric_even_if_it_is_never_a_number(spark):
    nan = float("nan")
    rows = [(1, 7, 1, 0.1, 0.5, 0.4, nan), (1, 7, 2, 0.1, 0.4, 0.3, nan), (2, 7, 1, 0.1, 0.5, 0.4, None)]
    history = spark.createDataFrame(rows, "run_id long, model_id long, epoch int, lr double, loss double, val_loss double, val_auc double")
    got = {r["run_id"]: (r["monitor"], r["best_epoch"]) for r in best_epochs(history).collect()}
    assert got == {1: ("val_auc", None), 2: ("val_loss", 1)}


def test_totals_without_values(spark):
    rows = spark.createDataFrame([(None, "x"), ("NA", "x")], "a string, b string")
    assert [tuple(r) for r in group_counts(rows, ["a", "b"]).collect()] == [(None, None, True, 0)]
    totals = {r["column"]: r["count"] for r in value_counts(rows, ["a", "b"]).where("rank = 0").collect()}
    assert totals == {"a": 0, "b": 2}


@pytest.mark.parametrize(
    ("line", "fields"),
    [
        (",b,c", [None, "b", "c"]),
        (",,", [None, None, None]),
        ('"a\rb","c d",e', ["a\rb", "c d", "e"]),
        ('a,"b,""c""",d\r', ["a", 'b,"c"', "d"]),
        ("a,b,c\r\r", ["a", "b", "c\r"]),
    ],
)
def test_csv_fields(spark, line, fields):
    rows = spark.createDataFrame([("f", 2, line)], "file_name string, line_no long, line string")
    got = parse_lines(rows, columns=["x", "y", "z"], long_columns=[], double_columns=[]).first()
    assert got["reason"] is None and [got["x"], got["y"], got["z"]] == fields


def test_scaling_statistics_come_from_all_actual_values(spark, tmp_path):
    targets = ["Project_Grade", "Quiz_Score_Avg", "Progress_Percentage", "Satisfaction_Rating"]
    inf = float("inf")
    rows = [(1, "train", 10.0, None), (1, "train", 20.0, 4.0), (1, "train", inf, 1.0), (1, "test", 99.0, 25.0)]
    table = spark.createDataFrame(rows, "run_id long, split string, actual double, pred double").withColumn("Student_ID", F.lit("s"))
    cells = [c for t in targets for c in (F.col("actual").alias(t), F.col("pred").alias(f"{t}_pred"))]
    table.select("run_id", "Student_ID", "split", *cells).write.parquet(f"{tmp_path}/grade_predictions.parquet")
    got = evaluation.inverse_scale_predictions_job(spark, str(tmp_path)).where("target = 'Project_Grade'").collect()
    # Mean 15 and standard deviation 5 over the actual values 10 and 20.
    assert sorted(r["z"] for r in got if r["z"] is not None) == pytest.approx([-2.8, -2.2, 2.0])


def test_merge_reads_only_the_columns_in_use(spark, sf001):
    plan = features.map_completion_label_job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    schema = plan[plan.index("ReadSchema") :].split("\n")[0]
    assert "Completed" in schema and "ingested_at" in schema and "City" not in schema


def test_streams_read_tables_of_several_files(spark, tmp_path):
    rows = [(1, "s", "test", dt.datetime(2024, 1, 1), i % 2, 0.9 * (i % 2), None) for i in range(12)]
    columns = "run_id long, Student_ID string, split string, scored_at timestamp, label int, probability double, logits array<double>"
    spark.createDataFrame(rows, columns).repartition(4).write.parquet(f"{tmp_path}/completion_scores.parquet")
    got = streaming.stream_confusion_matrix_job(spark, str(tmp_path))
    want = evaluation.confusion_matrix_job(spark, str(tmp_path))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect())) and got.count() == 4
