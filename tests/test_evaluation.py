import math
import tracemalloc

import numpy as np
import pytest
from comparison import assert_same
from pyspark.sql import functions as F

from learnlytics.operators import evaluate as ev
from learnlytics.plans import evaluation as evp

SQL_CASES = [
    ("regression_metrics_job", "REGRESSION_METRICS_SQL"),
    ("macro_average_job", "MACRO_AVERAGE_SQL"),
    ("residuals_job", "RESIDUALS_SQL"),
    ("residual_range_job", "RESIDUAL_RANGE_SQL"),
    ("confusion_matrix_job", "CONFUSION_MATRIX_SQL"),
    ("binary_metrics_job", "BINARY_METRICS_SQL"),
    ("roc_auc_job", "ROC_AUC_SQL"),
    ("log_loss_job", "LOG_LOSS_SQL"),
    ("class_distribution_job", "CLASS_DISTRIBUTION_SQL"),
    ("class_weights_job", "CLASS_WEIGHTS_SQL"),
    ("split_summary_job", "SPLIT_SUMMARY_SQL"),
    ("threshold_scores_job", "THRESHOLD_SCORES_SQL"),
]


@pytest.mark.parametrize("job,sql", SQL_CASES)
def test_evaluation_matches_sql(spark, sf001, job, sql):
    assert_same(getattr(evp, job)(spark, sf001), sf001, getattr(evp, sql))


@pytest.mark.parametrize("job,sql", [SQL_CASES[0], SQL_CASES[4], SQL_CASES[6]])
def test_evaluation_on_odd_rows(spark, odd, job, sql):
    assert_same(getattr(evp, job)(spark, odd), odd, getattr(evp, sql))


def _fixture(spark):
    labels = [0, 0, 1, 1, 0, 1]
    scores = [0.1, 0.5, 0.5, 0.8, 0.7, 0.9]
    return spark.createDataFrame(
        [(1, y, p) for y, p in zip(labels, scores)], "run_id long, label int, probability double"
    ).withColumn("predicted", ev.threshold("probability"))


def test_small_classification_example(spark):
    df = _fixture(spark)
    counts = ev.confusion_counts(df, ["run_id"]).first()
    assert (counts["tn"], counts["fp"], counts["fn"], counts["tp"]) == (2, 1, 1, 2)
    m = ev.binary_metrics(ev.confusion_counts(df, ["run_id"]), ["run_id"]).first()
    for k in ["accuracy", "precision", "recall", "f1_score"]:
        assert math.isclose(m[k], 2 / 3)
    assert math.isclose(ev.roc_auc(df, ["run_id"]).first()["auc_roc"], 0.833333, abs_tol=1e-6)
    assert math.isclose(ev.log_loss(df, ["run_id"]).first()["log_loss"], 0.504022, abs_tol=1e-6)
    swapped = df.withColumn("label", 1 - F.col("label"))
    assert math.isclose(ev.roc_auc(swapped, ["run_id"]).first()["auc_roc"], 1 - 0.833333, abs_tol=1e-6)
    one_class = df.where("label = 1")
    assert ev.roc_auc(one_class, ["run_id"]).first()["auc_roc"] is None


def test_no_predicted_positives(spark):
    df = spark.createDataFrame([(1, 0, 0.1), (1, 1, 0.2)], "run_id long, label int, probability double")
    df = df.withColumn("predicted", ev.threshold("probability"))
    m = ev.binary_metrics(ev.confusion_counts(df, ["run_id"]), ["run_id"]).first()
    assert m["precision"] == 0.0 and m["f1_score"] == 0.0


def test_regression_example(spark):
    df = spark.createDataFrame([(1.0, 1.5), (2.0, 2.0), (3.0, 2.0), (4.0, 5.0)], "y double, y_pred double")
    m = ev.regression_metrics(ev.regression_pairs(df, ["y"]), ["target"]).first()
    assert (round(m["mse"], 6), round(m["rmse"], 6), round(m["mae"], 6), round(m["r2"], 6)) == (0.5625, 0.75, 0.625, 0.55)


def _brute_roc(labels, scores):
    thr = sorted(set(scores), reverse=True)
    pts = [(math.inf, 0, 0)]
    for t in thr:
        pts.append((t, sum(1 for y, s in zip(labels, scores) if s >= t and y == 0), sum(1 for y, s in zip(labels, scores) if s >= t and y == 1)))
    keep = [0]
    for i in range(1, len(pts) - 1):
        d_fp = pts[i + 1][1] - 2 * pts[i][1] + pts[i - 1][1]
        d_tp = pts[i + 1][2] - 2 * pts[i][2] + pts[i - 1][2]
        if d_fp or d_tp:
            keep.append(i)
    keep.append(len(pts) - 1)
    N, P = labels.count(0), labels.count(1)
    return [(pts[i][0], pts[i][1] / N, pts[i][2] / P) for i in keep]


def test_roc_curve_matches_brute_force(spark):
    rng = np.random.default_rng(5)
    labels = [int(x) for x in rng.integers(0, 2, 300)]
    scores = [float(x) for x in np.round(rng.random(300), 2)]
    df = spark.createDataFrame([(7, y, p) for y, p in zip(labels, scores)], "run_id long, label int, probability double")
    got = sorted((r["point"], r["threshold"], r["fpr"], r["tpr"]) for r in ev.roc_curve(df, ["run_id"]).collect())
    want = _brute_roc(labels, scores)
    assert [g[0] for g in got] == list(range(len(want)))
    for g, w in zip(got, want):
        assert g[1] == w[0] and math.isclose(g[2], w[1]) and math.isclose(g[3], w[2])


def test_binned_auc_matches_brute_force(spark):
    rng = np.random.default_rng(9)
    labels = [int(x) for x in rng.integers(0, 2, 400)]
    scores = [float(x) for x in np.round(rng.random(400), 3)] 
    df = spark.createDataFrame([(1, y, p) for y, p in zip(labels, scores)], "run_id long, label int, probability double")
    th = ev.binned_thresholds()
    P, N = labels.count(1), labels.count(0)
    tpr = [sum(1 for y, s in zip(labels, scores) if y == 1 and s > t) / P for t in th]
    fpr = [sum(1 for y, s in zip(labels, scores) if y == 0 and s > t) / N for t in th]
    want = sum((fpr[k] - fpr[k + 1]) * (tpr[k] + tpr[k + 1]) / 2 for k in range(len(th) - 1))
    assert math.isclose(ev.binned_auc(df, ["run_id"]).first()["binned_auc"], want, abs_tol=1e-12)


def test_approx_auc_close_to_exact(spark, sf001):
    exact = {r["run_id"]: r["auc_roc"] for r in evp.roc_auc_job(spark, sf001).collect()}
    approx = {r["run_id"]: r["auc_roc"] for r in evp.approx_roc_auc_job(spark, sf001).collect()}
    assert exact.keys() == approx.keys()
    for k, v in exact.items():
        assert (v is None and approx[k] is None) or abs(v - approx[k]) <= 0.005


def test_histogram_matches_numpy(spark):
    rng = np.random.default_rng(2)
    vals = [float(x) for x in rng.normal(0, 3, 500)]
    df = spark.createDataFrame([(1, v) for v in vals], "g long, residual double")
    rows = sorted(ev.residual_histogram(df, ["g"]).collect(), key=lambda r: r["bin"])
    counts, edges = np.histogram(np.array(vals), bins="auto")
    assert [r["count"] for r in rows] == counts.tolist()
    assert np.allclose([r["lower"] for r in rows], edges[:-1])
    const = spark.createDataFrame([(1, 2.0), (1, 2.0)], "g long, residual double")
    r = ev.residual_histogram(const, ["g"]).collect()
    assert [(x["lower"], x["upper"], x["count"]) for x in r] == [(1.5, 2.5, 2)]


def test_density_matches_formula(spark):
    vals = [0.5, -1.0, 2.0, 0.0, 0.25]
    df = spark.createDataFrame([(1, v) for v in vals], "g long, residual double")
    rows = sorted(ev.residual_density(df, ["g"]).collect(), key=lambda r: r["point"])
    arr = np.array(vals)
    h = arr.std(ddof=1) * len(arr) ** -0.2
    xs = np.linspace(arr.min(), arr.max(), 200)
    want = [np.exp(-((x - arr) ** 2) / (2 * h * h)).sum() / (len(arr) * h * math.sqrt(2 * math.pi)) for x in xs]
    assert len(rows) == 200
    assert np.allclose([r["density"] for r in rows], want)


def test_report_and_logits(spark, sf001):
    rep = evp.classification_report_job(spark, sf001).collect()
    by_run = {}
    for r in rep:
        by_run.setdefault(r["run_id"], {})[r["row"]] = r
    for rows in by_run.values():
        assert set(rows) == {"0", "1", "accuracy", "macro avg", "weighted avg"}
        assert rows["accuracy"]["support"] == rows["0"]["support"] + rows["1"]["support"]
    ll = evp.log_loss_from_logits_job(spark, sf001).collect()
    assert all(r["log_loss"] >= 0 for r in ll)
    am = evp.argmax_logits_job(spark, sf001).where("logits IS NOT NULL").limit(20).collect()
    for r in am:
        if r["logits"] is not None and None not in r["logits"]:
            assert r["predicted_class"] == int(np.argmax(r["logits"]))


def test_calibration_matches_sql(spark, sf001):
    assert_same(evp.calibration_table_job(spark, sf001), sf001, evp.CALIBRATION_TABLE_SQL)


def test_approx_auc_recounts_crowded_runs(spark):
    import numpy as np

    rng = np.random.default_rng(3)
    # Made-up scores: run 1 spread out, run 2 crowded into one tiny interval (within a bin).
    rows = [(1, int(y), float(p)) for y, p in zip(rng.integers(0, 2, 300), rng.random(300))]
    rows += [(2, int(i >= 150), 0.5 + 1e-7 * float(i)) for i in range(300)]
    df = spark.createDataFrame(rows, "run_id long, label int, probability double")
    exact = {r["run_id"]: r["auc_roc"] for r in ev.roc_auc(df, ["run_id"]).collect()}
    approx = {r["run_id"]: r["auc_roc"] for r in ev.approx_roc_auc(df, ["run_id"]).collect()}
    assert exact.keys() == approx.keys()
    for k in exact:
        assert abs(exact[k] - approx[k]) <= 0.005
    assert exact[2] == 1.0


def test_one_class_runs_give_null_or_no_row(spark):
    # Made-up scores: run 1 has both classes, run 2 only positives.
    rows = [(1, 0, 0.2), (1, 1, 0.7), (1, 1, 0.4), (2, 1, 0.9), (2, 1, 0.3)]
    df = spark.createDataFrame(rows, "run_id long, label int, probability double")
    assert {r["run_id"]: r["auc_roc"] for r in ev.roc_auc(df, ["run_id"]).collect()} == {1: 1.0, 2: None}
    approx = {r["run_id"]: r["auc_roc"] for r in ev.approx_roc_auc(df, ["run_id"]).collect()}
    assert approx[1] == 1.0 and approx[2] is None
    assert [r["run_id"] for r in ev.binned_auc(df, ["run_id"]).collect()] == [1]
    assert {r["run_id"] for r in ev.roc_curve(df, ["run_id"]).collect()} == {1}


def test_kernels_are_summed_in_bounded_pieces():
    x, grid = np.random.default_rng(3).normal(size=40_000), np.linspace(-3, 3, 200)
    tracemalloc.start()
    sums = ev.kernels_on_grid(x, grid, 0.3)
    assert tracemalloc.get_traced_memory()[1] < 2_000_000
    tracemalloc.stop()
    assert np.allclose(sums[::50], [np.exp(-((g - x) ** 2) / 0.18).sum() for g in grid[::50]])
