"""Every job that has DuckDB SQL agrees with it on the odd tables (nulls, repeats, repeated keys)."""

import pytest
from comparison import assert_same

from learnlytics.plans import evaluation, exploration, features, history, monitoring, prepare

CASES = [
    (exploration, "group_counts"), (exploration, "value_counts"), (exploration, "table_summary"),
    (exploration, "column_profile"), (exploration, "encoding_plan"),
    (features, "current_enrolments"), (features, "null_non_finite"), (features, "map_completion_label"),
    (features, "repair_label"), (features, "parse_enrolment_date"), (features, "calendar_features"),
    (features, "days_since_enrolment"), (features, "engagement_features"), (features, "resource_features"),
    (features, "interaction_features"), (features, "course_outcomes"),
    (prepare, "median_impute"), (prepare, "mode_impute"),
    (evaluation, "regression_metrics"), (evaluation, "macro_average"), (evaluation, "residuals"),
    (evaluation, "residual_range"), (evaluation, "confusion_matrix"), (evaluation, "binary_metrics"),
    (evaluation, "roc_auc"), (evaluation, "log_loss"), (evaluation, "class_distribution"),
    (evaluation, "class_weights"), (evaluation, "split_summary"), (evaluation, "threshold_scores"),
    (evaluation, "calibration_table"),
    (monitoring, "metrics_by_student_group"), (monitoring, "tune_decision_threshold"), (monitoring, "feature_drift_by_month"),
    (history, "clean_training_history"), (history, "best_epoch_per_run"),
]


@pytest.mark.parametrize("module,name", CASES, ids=[n for _, n in CASES])
def test_matches_sql_on_odd_tables(spark, odd, module, name):
    assert_same(getattr(module, f"{name}_job")(spark, odd), odd, getattr(module, f"{name.upper()}_SQL"))
