"""Preparing and scoring newly landed records with what current enrolments taught."""

import datetime
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from learnlytics.operators.network import load_networks
from learnlytics.plans import arrivals, features, prepare
from learnlytics.plans.ingest import ingest_enrolment_csv_job
from learnlytics.schema import DERIVED_FEATURES, NUMERIC_FEATURES
from learnlytics.sources.tables import read_table


def test_current_rows_prepare_as_when_fitted(spark, sf001):
    state = arrivals.fit_state(read_table(spark, sf001, "enrolments"))
    current = features.read_current(spark, sf001)
    records = current.withColumns({"file_name": F.col("Student_ID"), "line_no": F.lit(2)})
    got = {r["Student_ID"]: r for r in arrivals.prepare_records(records, state).collect()}
    scaled = {r["Student_ID"]: r for r in prepare.standardize_features_job(spark, sf001).collect()}
    dummies = {r["Student_ID"]: r["dummies"] for r in prepare.dummy_encode_job(spark, sf001).collect()}
    codes = {r["Student_ID"]: r["codes"] for r in prepare.ordinal_encode_job(spark, sf001).collect()}
    assert set(got) == set(scaled)
    for student, row in got.items():
        assert row["dummies"] == dummies[student] and row["codes"] == codes[student]
        assert [row["features"][c] for c in NUMERIC_FEATURES] == pytest.approx([scaled[student][c] for c in NUMERIC_FEATURES])
    derived = features.derived_features_job(spark, sf001).toPandas().set_index("Student_ID")[DERIVED_FEATURES].astype(float)
    derived = derived.fillna(derived.median())
    derived = (derived - derived.mean()) / derived.std(ddof=0)
    for student, row in list(got.items())[:500]:
        assert [row["features"][c] for c in DERIVED_FEATURES] == pytest.approx(derived.loc[student].tolist(), abs=1e-9)


def test_new_records_keep_their_rows_and_report_unseen_levels(spark, sf001, data_root, tmp_path):
    out = str(tmp_path)
    rows = arrivals.prepare_new_enrolments_job(spark, sf001, out)
    records = ingest_enrolment_csv_job(spark, sf001)
    assert rows.count() == records.count() == rows.select("file_name", "line_no").distinct().count()
    state = prepare.PreparationState.load(spark, f"{out}/preparation")
    odd = records.limit(1).withColumns({"Gender": F.lit("unheard of"), "City": F.lit("Atlantis")})
    found = {(r["column"], r["value"]): r["count"] for r in arrivals.unseen_levels(odd, state).collect()}
    assert found["Gender", "unheard of"] == found["City", "Atlantis"] == 1
    (row,) = arrivals.prepare_records(odd, state).collect()
    assert row["codes"]["City"] is None
    assert not any(v for k, v in row["dummies"].items() if k.startswith("Gender_"))
    other = read_table(spark, f"{data_root}/sf0.001", "enrolments")
    assert arrivals.stored_state(spark, f"{out}/preparation", other).to_json() == state.to_json()


def test_forecasts_fill_gaps_from_current_enrolments(spark, sf001):
    got = arrivals.predict_new_enrolments_job(spark, sf001).toPandas()
    records = ingest_enrolment_csv_job(spark, sf001).toPandas()
    nets = load_networks(read_table(spark, sf001, "models"), read_table(spark, sf001, "model_weights"))
    assert len(got) == len(records) * sum(len(n.target_names) for n in nets)
    current = features.read_current(spark, sf001).toPandas()
    for net in nets:
        seen = current[net.feature_names].astype(float).replace([np.inf, -np.inf], np.nan).median()
        x = records[net.feature_names].astype(float).replace([np.inf, -np.inf], np.nan).fillna(seen)
        want = records[["file_name", "line_no"]].copy()
        want["want"] = net.outputs(x.to_numpy())[:, -1]
        mine = got[(got["model_id"] == net.model_id) & (got["output"] == net.target_names[-1])]
        both = mine.merge(want, on=["file_name", "line_no"])
        assert len(both) == len(records)
        assert np.allclose(both["value"], both["want"])
        if net.task == "regression":
            assert both["prediction"].isna().all()
        else:
            cut = 0.5 if net.threshold is None else net.threshold
            assert (both["prediction"] == (both["value"] > cut)).all()


def test_forecast_errors_by_month(spark):
    # Made-up forecasts and outcomes.
    nan, log = float("nan"), math.log
    grades, chances = (1, "Project_Grade"), (2, "Completed")
    march, april = "landing/enrolments/2021/03/05/a.csv", "landing/enrolments/2021/04/31/a.csv"
    forecasts = [
        (march, 1, "a", *grades, 50.0, None), (march, 1, "a", *grades, 50.0, None), (march, 2, "b", *grades, 60.0, None),
        (march, 3, "c", *grades, 70.0, None), (march, 4, "nobody", *grades, 70.0, None), (march, 5, "a", *grades, nan, None),
        (march, 1, "a", *chances, 0.8, 1), (march, 2, "b", *chances, 0.6, 1), (april, 1, "c", *chances, 0.6, 1),
    ]
    forecasts = spark.createDataFrame(
        forecasts, "file_name string, line_no long, Student_ID string, model_id long, output string, value double, prediction int"
    )
    outcomes = [("a", 1, 0.0, "Not Completed"), ("a", 2, 53.0, "Completed"), ("b", 1, 56.0, "Not Completed"), ("c", 1, 9.0, "Completed"), ("c", 2, None, None)]
    outcomes = spark.createDataFrame(outcomes, "Student_ID string, ingested_at int, Project_Grade double, Completed string")
    outcomes = outcomes.withColumns({t: F.lit(1.0) for t in ("Quiz_Score_Avg", "Progress_Percentage", "Satisfaction_Rating")})
    models = spark.createDataFrame([(1, "regression"), (2, "classification")], "model_id long, task string")
    found = {(r["model_id"], r["month"]): tuple(r)[3:] for r in arrivals.forecast_errors(forecasts, outcomes, models).collect()}
    month = datetime.date(2021, 3, 1)
    assert found == {
        (1, month): (6, 3, pytest.approx(10 / 3), pytest.approx((34 / 3) ** 0.5), None, None),
        (2, month): (2, 2, None, None, 0.5, pytest.approx(-(log(0.8) + log(0.4)) / 2)),
        (2, None): (1, 0, None, None, None, None),
    }
