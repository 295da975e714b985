"""Shapes of physical plans: pushdown, pruning, no Python outside model work, no global windows."""

import contextlib
import io
import re

import pytest

from learnlytics.plans import evaluation as evp
from learnlytics.plans import exploration as ex
from learnlytics.plans import features as fp
from learnlytics.plans import history as hp


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def global_windows(plan: str) -> list[str]:
    """Window specs without partition keys: their first item is an ordering or the frame."""
    found = []
    for spec in re.findall(r"windowspecdefinition\(([^,]*)", plan):
        first = spec.strip()
        if first.startswith("specifiedwindowframe") or " ASC" in first or " DESC" in first:
            found.append(first)
    return found


def test_global_window_detector(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    df = spark.range(10)
    assert global_windows(plan_of(df.withColumn("r", F.row_number().over(Window.orderBy("id")))))
    assert not global_windows(plan_of(df.withColumn("r", F.row_number().over(Window.partitionBy("id").orderBy("id")))))


DECLARATIVE_JOBS = [
    ex.group_counts_job,
    ex.table_summary_job,
    ex.column_profile_job,
    fp.current_enrolments_job,
    fp.derived_features_job,
    fp.engagement_features_job,
    evp.regression_metrics_job,
    evp.confusion_matrix_job,
    evp.log_loss_job,
    evp.binned_auc_job,
    evp.class_weights_job,
    hp.best_epoch_per_run_job,
    ex.value_counts_job,
    evp.roc_auc_job,
    evp.roc_curve_job,
]


@pytest.mark.parametrize("job", DECLARATIVE_JOBS, ids=lambda j: j.__name__)
def test_no_python_and_no_global_window(spark, sf001, job):
    plan = plan_of(job(spark, sf001))
    for python_node in ["BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"]:
        assert python_node not in plan
    assert not global_windows(plan)


def test_filters_and_columns_reach_the_scan(spark, sf001):
    plan = plan_of(evp.regression_metrics_job(spark, sf001))
    assert "PushedFilters: [IsNotNull(split), EqualTo(split,test)]" in plan
    read = re.search(r"ReadSchema: struct<(.*)>", plan).group(1)
    assert "Student_ID" not in read and "scored_at" not in read
    plan = plan_of(ex.group_counts_job(spark, sf001))
    assert re.search(r"ReadSchema: struct<Course_Name:string,Category:string>", plan)


def test_aggregates_combine_before_the_shuffle(spark, sf001):
    for job in [ex.group_counts_job, evp.confusion_matrix_job, fp.read_current]:
        plan = plan_of(job(spark, sf001))
        assert "partial_" in plan
