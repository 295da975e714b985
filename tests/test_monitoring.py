"""Thresholds, group metrics, input drift and split balance."""

from collections import Counter

import pytest
from comparison import assert_same

from learnlytics.plans import monitoring, prepare
from learnlytics.schema import CATEGORICAL_COLUMNS


@pytest.mark.parametrize("name", ["metrics_by_student_group", "tune_decision_threshold", "feature_drift_by_month"])
def test_matches_sql(spark, sf001, name):
    assert_same(getattr(monitoring, f"{name}_job")(spark, sf001), sf001, getattr(monitoring, f"{name.upper()}_SQL"))


def test_best_threshold_and_its_ties(spark):
    rows = [("a", 0, 0.2), ("a", 1, 0.3), ("a", 1, 0.9)]  # only 0.2 parts the classes
    rows += [("b", 0, 0.1), ("b", 1, 0.7), ("b", 1, 0.7)]  # 0.1 and 0.5 do
    rows += [("c", 0, 0.4), ("c", 0, 0.8)]  # no threshold finds anything
    found = monitoring.best_thresholds(spark.createDataFrame(rows, "m string, label int, probability double"), ["m"])
    assert {r["m"]: (r["threshold"], r["best_f1"]) for r in found.collect()} == {"a": (0.2, 1.0), "b": (0.5, 1.0), "c": (0.5, 0.0)}


def test_split_balance_counts_every_combination(spark):
    rows = [("train", 0, "x"), ("train", 0, "y"), ("test", 0, "x"), ("train", 1, None)]
    found = monitoring.split_balance(spark.createDataFrame(rows, "split string, label int, kind string"), ["kind"])
    got = {(r["split"], r["label"], r["level"]): tuple(r)[4:] for r in found.collect()}
    assert len(got) == 3 * 2 * 3
    assert got["train", 0, "x"] == (1, 2, 0.5, 2 / 3)
    assert got["test", 0, "y"] == (0, 1, 0.0, 1 / 3)
    assert got["validation", 1, None] == (0, 0, None, 1.0)


def test_split_balance_follows_the_stratified_split(spark, sf001):
    split = prepare.stratified_split_job(spark, sf001).toPandas()
    filled = prepare.mode_impute_job(spark, sf001).toPandas()
    both = split.merge(filled, on="Student_ID")
    want = Counter((s, y, c, v) for c in CATEGORICAL_COLUMNS for s, y, v in zip(both["split"], both["label"], both[c]))
    got = {tuple(r)[:4]: r["rows"] for r in monitoring.explain_split_balance_job(spark, sf001).collect()}
    assert {k: n for k, n in got.items() if n} == dict(want)
