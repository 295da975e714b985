"""End-to-end checks of the training jobs on the sf0.01 tables (slow)."""

import math
import threading

from pyspark.sql import functions as F

from learnlytics.plans import training as tp
from learnlytics.plans.features import read_current


def test_grade_regressor_quality_and_selection(spark, sf001):
    run = tp.train_grade_regressor(spark, sf001)
    m = {r["target"]: r for r in run.metrics.collect()}
    assert m["Project_Grade"]["r2"] > 0 and m["Progress_Percentage"]["r2"] > 0
    assert all(math.isclose(r["rmse"], math.sqrt(r["mse"])) for r in m.values())
    r = run.result
    assert 1 <= r.best_epoch <= r.epochs_run <= 70
    assert r.epochs_run == 70 or r.epochs_run - r.best_epoch == 20
    assert r.best_value == min(h["val_loss"] for h in r.history)
    assert run.history.count() == r.epochs_run
    # The saved best model scores exactly like the in-memory one.
    saved = tp.load_saved(spark, f"{run.out}/model")
    assert [n.name for n in saved] == ["grade_regressor_best", "grade_regressor_final"]
    assert all((a.kernel == b.kernel).all() for a, b in zip(saved[0].layers, run.network.layers))


def test_fullbatch_classifier_beats_majority(spark, sf001):
    out, res, net, data = tp.train_fullbatch_classifier(spark, sf001)
    row = out.first()
    test = data.where(F.col("split") == "test")
    share = test.groupBy("label").count().agg(F.max("count")).first()[0] / test.count()
    assert row["test_accuracy"] > share
    assert len(res.history) == 150


def test_continue_training_lowers_loss(spark, sf001):
    rows = sorted(tp.continue_training_job(spark, sf001).collect(), key=lambda r: r["epoch"])
    assert [r["epoch"] for r in rows] == list(range(1, 101))
    assert rows[-1]["loss"] < rows[0]["loss"]


def test_save_and_load_is_exact(spark, sf001):
    rows = tp.save_and_load_model_job(spark, sf001).collect()
    assert len(rows) == 5 and all(r["n_different"] == 0 for r in rows)


def test_run_experiment_report(spark, data_root):
    report = tp.run_experiment_job(spark, f"{data_root}/sf0.001").collect()
    metrics = {(r["task"], r["metric"]): r["value"] for r in report}
    for m in ["accuracy", "precision", "recall", "f1_score", "auc_roc"]:
        assert 0.0 <= metrics[("classification", m)] <= 1.0
    for t in ["Project_Grade", "Quiz_Score_Avg", "Progress_Percentage", "Satisfaction_Rating"]:
        assert math.isclose(metrics[("regression", f"{t}.rmse")] ** 2, metrics[("regression", f"{t}.mse")])
    assert ("regression", "mean_r2") in metrics


def test_both_networks_of_an_experiment_train_side_by_side(monkeypatch):
    both = threading.Barrier(2, timeout=10)
    for job in ("train_grade_regressor", "train_completion_classifier"):
        monkeypatch.setattr(tp, job, lambda spark, data_dir, out, prepared: (both.wait() >= 0, out))
    assert tp.train_both(None, None, None, "run") == ((True, "run/regression"), (True, "run/classification"))


def test_regression_workflow_compares_chosen_students(spark, data_root, tmp_path):
    data_dir, out = f"{data_root}/sf0.001", str(tmp_path)
    students = read_current(spark, data_dir).select("Student_ID").orderBy("Student_ID").limit(3)
    metrics = {r["target"]: r for r in tp.regression_workflow(spark, data_dir, out, students).collect()}
    assert len(metrics) == 5 and all(math.isclose(r["rmse"], math.sqrt(r["mse"])) for r in metrics.values())
    compared = spark.read.parquet(f"{out}/record_comparison").collect()
    assert len(compared) == 15
    # In original units: the actual grades are those of the table.
    grade = {r["Student_ID"]: r["Project_Grade"] for r in read_current(spark, data_dir).collect()}
    for r in compared:
        assert r["residual"] == r["actual"] - r["predicted"]
        if r["target"] == "Project_Grade" and grade[r["Student_ID"]] is not None:
            assert r["actual"] == grade[r["Student_ID"]]
    assert spark.read.parquet(f"{out}/residual_density").count() == 1000


def test_classification_workflow_repairs_one_class_labels(spark, data_root, tmp_path, monkeypatch):
    packed, pack = [], tp.shards_of
    monkeypatch.setattr(tp, "shards_of", lambda df: packed.append(df) or pack(df))
    rows = spark.read.parquet(f"{data_root}/sf0.001/enrolments.parquet").withColumn("Completed", F.lit("Not Completed"))
    rows.write.parquet(f"{tmp_path}/data/enrolments.parquet")
    report = tp.classification_workflow(spark, f"{tmp_path}/data", f"{tmp_path}/out")
    support = {r["row"]: r["support"] for r in report.collect()}
    assert support["0"] > 0 and support["1"] > 0
    assert len(packed) == 1  # all four classifiers learn from the same shards
    assert spark.read.parquet(f"{tmp_path}/out/log_loss").first()["log_loss"] > 0


def test_designs_compete_on_validation_rows(spark, data_root, tmp_path):
    out = str(tmp_path)
    found = tp.compare_classifier_designs_job(spark, f"{data_root}/sf0.001", out)
    rows = {r["design"]: r for r in found.collect()}
    assert set(rows) == {"first", "deep", "final"}
    (best,) = (r for r in rows.values() if r["selected"])
    assert all((best["val_accuracy"], -best["val_loss"]) >= (r["val_accuracy"], -r["val_loss"]) for r in rows.values())
    assert [n.name for n in tp.load_saved(spark, f"{out}/model")] == [f"completion_classifier_{best['design']}"]
    epochs = {r["design"]: (r["count"], r["last"]) for r in spark.read.parquet(f"{out}/history").groupBy("design").agg(
        F.count("*").alias("count"), F.max("epoch").alias("last")).collect()}
    assert epochs == {"first": (120, 120), "deep": (150, 150), "final": (150, 150)}
