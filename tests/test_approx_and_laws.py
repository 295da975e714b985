"""Error bounds of the approximate jobs and laws of the remaining evaluation jobs."""

import math

import numpy as np
from pyspark.sql import functions as F

from learnlytics.plans import evaluation as evp
from learnlytics.plans import prepare as pp
from learnlytics.plans.features import read_current
from learnlytics.operators.impute import numeric_cells
from learnlytics.schema import NUMERIC_COLUMNS


def test_approx_residual_quantiles_rank_error(spark, sf001):
    approx = evp.approx_residual_quantiles_job(spark, sf001).collect()
    groups = {}
    for r in evp.residuals_job(spark, sf001).collect():
        groups.setdefault((r["run_id"], r["target"]), []).append(r["residual"])
    assert len(approx) == 5 * len(groups)
    for r in approx:
        values = sorted(groups[(r["run_id"], r["target"])])
        n = len(values)
        target = math.ceil(r["q"] * n)
        ranks = [i + 1 for i, v in enumerate(values) if v == r["value"]]
        assert ranks, "value must be one of the group's residuals"
        assert min(abs(k - target) for k in ranks) <= 0.01 * n + 1


def test_approx_median_fill_rank_error(spark, sf001):
    rows = {r["column"]: r for r in pp.approx_median_impute_job(spark, sf001).collect()}
    assert list(rows) == NUMERIC_COLUMNS
    cells = numeric_cells(read_current(spark, sf001), NUMERIC_COLUMNS).where("value IS NOT NULL").collect()
    by_col = {}
    for c in cells:
        by_col.setdefault(c["column"], []).append(c["value"])
    for col, values in by_col.items():
        values.sort()
        n = len(values)
        assert rows[col]["n_present"] == n
        ranks = [i + 1 for i, v in enumerate(values) if v == rows[col]["fill"]]
        assert ranks and min(abs(k - math.ceil(n / 2)) for k in ranks) <= 0.001 * n + 1


def test_inverse_scale_round_trip(spark, sf001):
    out = evp.inverse_scale_predictions_job(spark, sf001)
    gp = spark.read.parquet(f"{sf001}/grade_predictions.parquet")
    n_rows = gp.count()
    assert out.count() == 4 * n_rows
    pairs = out.where("pred_original IS NOT NULL").collect()
    preds = {}
    for r in gp.collect():
        for t in ["Project_Grade", "Quiz_Score_Avg", "Progress_Percentage", "Satisfaction_Rating"]:
            preds.setdefault((r["run_id"], r["Student_ID"], t), set()).add(r[t + "_pred"])
    for r in pairs[:2000]:
        assert any(p is not None and math.isclose(r["pred_original"], p, rel_tol=1e-9, abs_tol=1e-9) for p in preds[(r["run_id"], r["Student_ID"], r["target"])])


def test_compare_records_for_chosen_students(spark, sf001):
    gp = spark.read.parquet(f"{sf001}/grade_predictions.parquet")
    ids = [r["Student_ID"] for r in gp.select("Student_ID").distinct().orderBy("Student_ID").limit(3).collect()] + ["NOBODY"]
    out = evp.compare_records_job(spark, sf001, ids)
    chosen = gp.where(F.col("Student_ID").isin(ids)).count()
    assert out.count() == 4 * chosen
    assert out.where("error IS NOT NULL AND abs(error - (actual - predicted)) > 1e-9").count() == 0
    assert out.where("Student_ID = 'NOBODY'").count() == 0
