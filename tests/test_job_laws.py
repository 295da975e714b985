"""Laws and brute-force checks for jobs whose results have no single SQL statement."""

import math

import pytest
from pyspark.sql import functions as F

from learnlytics.operators.split import split_sizes
from learnlytics.plans import evaluation as evp
from learnlytics.plans import prepare as pp
from learnlytics.schema import CATEGORICAL_COLUMNS, DERIVED_FEATURES, NULL_TOKENS, NUMERIC_FEATURES, TARGETS


def test_dummy_encode_matches_pandas(spark, sf001):
    got = {r["Student_ID"]: r["dummies"] for r in pp.dummy_encode_job(spark, sf001).collect()}
    plan = {r["column"]: r["encoding"] for r in pp.profile.encoding_plan(
        spark.read.parquet(f"{sf001}/enrolments.parquet"), CATEGORICAL_COLUMNS).collect()}
    onehot = [c for c in CATEGORICAL_COLUMNS if plan[c] == "onehot"]
    filled = pp.mode_impute_job(spark, sf001).toPandas()
    expected_names = set()
    for c in onehot:
        levels = sorted({v for v in filled[c] if v is not None and v not in NULL_TOKENS}, key=lambda s: s.encode())
        for v in levels[1:]:
            expected_names.add(f"{c}_{v}")
    some = next(iter(got.values()))
    assert set(some) == expected_names
    for row in filled.itertuples(index=False):
        d = got[row.Student_ID]
        for name in expected_names:
            col = max((c for c in onehot if name.startswith(c + "_")), key=len)
            assert d[name] == int(getattr(row, col) == name[len(col) + 1 :])


@pytest.mark.parametrize("job,cols", [(pp.standardize_features_job, NUMERIC_FEATURES), (pp.standardize_targets_job, TARGETS)])
def test_standardised_columns_have_unit_scale(spark, sf001, job, cols):
    df = job(spark, sf001)
    stats = df.agg(*[F.avg(c).alias(f"m{i}") for i, c in enumerate(cols)], *[F.stddev_pop(c).alias(f"s{i}") for i, c in enumerate(cols)]).first()
    for i, _ in enumerate(cols):
        assert abs(stats[f"m{i}"]) < 1e-9
        assert math.isclose(stats[f"s{i}"], 1.0, rel_tol=1e-9) or stats[f"s{i}"] == 0.0


def _ranked_ok(rows, score, ties_last_null=False):
    by_model = {}
    for r in rows:
        by_model.setdefault(r["model_id"], []).append(r)
    for group in by_model.values():
        key = lambda r: ((r[score] is None) if ties_last_null else False, -(r[score] or 0.0), r["run_id"])
        ordered = sorted(group, key=key)
        assert [r["rank"] for r in ordered] == list(range(1, len(group) + 1))


def test_leaderboards_rank_within_model(spark, sf001):
    reg = evp.regression_leaderboard_job(spark, sf001).collect()
    assert {r["run_id"] for r in reg} == {r["run_id"] for r in evp.macro_average_job(spark, sf001).collect()}
    _ranked_ok(reg, "mean_r2")
    cls = evp.classification_leaderboard_job(spark, sf001).collect()
    assert {r["run_id"] for r in cls} == {r["run_id"] for r in evp.binary_metrics_job(spark, sf001).collect()}
    _ranked_ok(cls, "auc_roc", ties_last_null=True)


def test_written_splits_and_feature_order(spark, sf001):
    written = pp.write_prepared_splits_job(spark, sf001)
    sizes = {r["split"]: r["count"] for r in written.groupBy("split").count().collect()}
    n = sum(sizes.values())
    assert (sizes["train"], sizes["validation"], sizes["test"]) == split_sizes(n)
    order = pp.assemble_features_job(spark, sf001).orderBy("position").collect()
    kinds = [r["kind"] for r in order]
    first_derived = kinds.index("derived")
    assert all(k in ("input", "ordinal") for k in kinds[:first_derived])
    assert [r["feature"] for r in order[first_derived : first_derived + 11]] == DERIVED_FEATURES
    assert all(k == "dummy" for k in kinds[first_derived + 11 :])
    width = len(written.first()["features"])
    assert width == len(order)
