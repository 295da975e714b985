import math
import random
import statistics
from collections import Counter

import pytest
from comparison import assert_same
from pyspark.sql import functions as F

from learnlytics.operators import impute, split
from learnlytics.operators.impute import fit_median, fit_mode
from learnlytics.operators.quantiles import exact_quantiles
from learnlytics.operators.scale import Standardizer
from learnlytics.operators.split import holdout_split, largest_remainder, split_sizes, stratified_split
from learnlytics.plans import prepare as pp
from learnlytics.session import materialize


def test_median_impute_matches_sql(spark, sf001):
    assert_same(pp.median_impute_job(spark, sf001), sf001, pp.MEDIAN_IMPUTE_SQL)


def test_mode_impute_matches_sql(spark, sf001):
    assert_same(pp.mode_impute_job(spark, sf001), sf001, pp.MODE_IMPUTE_SQL)


def test_median_and_mode_edge_cases(spark):
    df = spark.createDataFrame(
        [(1.0, "b"), (2.0, "a"), (3.0, "b"), (10.0, "a"), (None, None)], "x double, t string"
    )
    assert fit_median(df, ["x"]).fills == {"x": 2.5}
    assert fit_mode(df, ["t"]).fills == {"t": "a"}
    odd = spark.createDataFrame([(5.0,), (1.0,), (float("nan"),), (3.0,)], "x double")
    assert fit_median(odd, ["x"]).fills == {"x": 3.0}


def test_medians_of_many_values_and_missed_ranges(spark, monkeypatch):
    rng = random.Random(4)
    rows = [(rng.gauss(0, 1), float(rng.randint(0, 3)), None if i % 3 else float(i)) for i in range(20_001)]
    df = spark.createDataFrame(rows, "x double, few double, gaps double")
    expected = {c: statistics.median(r[i] for r in rows if r[i] is not None) for i, c in enumerate(df.columns)}
    assert fit_median(df, df.columns).fills == expected
    for name, value in (("NEAR_VALUES", 3), ("MARGIN", -0.2)):
        with monkeypatch.context() as patched:
            patched.setattr(impute, name, value)
            assert fit_median(df, df.columns).fills == expected
    assert fit_median(df.limit(0), ["x"]).fills == {"x": None}


def test_a_median_needs_only_the_values_around_it():
    near = [(6.0, 1), (5.0, 2)]
    assert impute._middle(near, total=9, below=3) == 5.0
    assert impute._middle(near, total=10, below=3) == 5.5
    assert impute._middle(near, total=9, below=5) == math.inf


def test_a_table_is_computed_once_and_not_cached_to_be_written(spark, monkeypatch):
    computed = spark.sparkContext.accumulator(0)

    def counted(batches):
        for rows in batches:
            computed.add(len(rows))
            yield rows

    df = spark.range(100).mapInPandas(counted, "id long")
    monkeypatch.setattr(type(df), "persist", lambda *args: pytest.fail("cached"))
    assert materialize(df).count() == 100 and computed.value == 100


def test_cuts_in_divided_ranges(spark, monkeypatch):
    df = spark.range(5000).select(F.col("id").cast("string").alias("k"), (F.col("id") % 3 % 2).cast("int").alias("label"))
    whole = {tuple(r) for r in stratified_split(df, "k", "label").collect()}
    monkeypatch.setattr(split, "CUT_ROWS", 2)
    assert {tuple(r) for r in stratified_split(df, "k", "label").collect()} == whole
    assert Counter(s for _, _, s in whole) == dict(zip(("train", "validation", "test"), split_sizes(5000)))


def test_approx_medians_fill_the_table(spark, sf001, tmp_path):
    fills = {r["column"]: r["fill"] for r in pp.approx_median_impute_job(spark, sf001, str(tmp_path)).collect()}
    filled = spark.read.parquet(f"{tmp_path}/filled")
    exact = pp.median_impute_job(spark, sf001)
    assert filled.columns == exact.columns and filled.count() == exact.count()
    changed = filled.alias("a").join(exact.alias("b"), "Student_ID").where("a.Time_Spent_Hours <> b.Time_Spent_Hours")
    assert {r[0] for r in changed.select("a.Time_Spent_Hours").distinct().collect()} <= {fills["Time_Spent_Hours"]}
    assert filled.where("Time_Spent_Hours is null").isEmpty()


def test_quantiles_match_numpy(spark):
    import numpy as np

    vals = [float(v) for v in np.random.default_rng(3).integers(-50, 50, size=997)]
    df = spark.createDataFrame([(i % 3, v) for i, v in enumerate(vals)], "g int, v double")
    got = {(r["g"], r["q"]): r["value"] for r in exact_quantiles(df, ["g"], "v", [0.05, 0.25, 0.5, 0.75, 0.95]).collect()}
    for g in range(3):
        arr = np.array([v for i, v in enumerate(vals) if i % 3 == g])
        for q in [0.05, 0.25, 0.5, 0.75, 0.95]:
            assert math.isclose(got[(g, q)], float(np.percentile(arr, q * 100)), abs_tol=1e-9)


def test_standardizer_population_scale(spark):
    df = spark.createDataFrame([(1.0, 7.0), (2.0, 7.0), (3.0, 7.0), (4.0, 7.0)], "a double, c double")
    s = Standardizer.fit(df, ["a", "c"])
    assert math.isclose(s.stds["a"], 1.118034, rel_tol=1e-6)
    out = s.transform(df).collect()
    assert [r["c"] for r in out] == [0.0] * 4
    back = s.inverse(s.transform(df)).collect()
    assert [round(r["a"], 9) for r in back] == [1.0, 2.0, 3.0, 4.0]


def test_largest_remainder():
    assert largest_remainder(3, {0: 1, 1: 1}) == {0: 2, 1: 1}
    assert sum(largest_remainder(7000, {0: 6100, 1: 2900}).values()) == 7000


def test_stratified_split_sizes_and_determinism(spark, sf001):
    df = pp.stratified_split_job(spark, sf001).persist()
    n = df.count()
    sizes = {r["split"]: r["count"] for r in df.groupBy("split").count().collect()}
    assert (sizes["train"], sizes["validation"], sizes["test"]) == split_sizes(n)
    assert df.select("Student_ID").distinct().count() == n
    again = stratified_split(
        df.select("Student_ID", "label").repartition(5).orderBy(F.rand(7)), "Student_ID", "label"
    )
    assert again.exceptAll(df.select(*again.columns)).count() == 0
    counts = {r["label"]: r["count"] for r in df.groupBy("label").count().collect()}
    train = {r["label"]: r["count"] for r in df.where("split = 'train'").groupBy("label").count().collect()}
    assert train == largest_remainder(sizes["train"], counts)


def test_holdout_split_exact(spark, sf001):
    df = pp.holdout_split_job(spark, sf001)
    n = df.count()
    assert df.where("split = 'test'").count() == math.ceil(0.2 * n)
    other = holdout_split(df.select("Student_ID").repartition(3), "Student_ID")
    assert other.exceptAll(df).count() == 0


def test_scaling_summary_law(spark, sf001):
    r = pp.scaling_summary_job(spark, sf001).first()
    assert abs(r["cell_mean"]) < 1e-9
    assert r["n_cells"] % 12 == 0
    # Each column has variance 1, or 0 if it is constant.
    assert math.isclose(r["cell_std"], 1, rel_tol=1e-9)


def test_prepare_and_reload(spark, sf001):
    from learnlytics.plans.features import read_current
    from learnlytics.session import run_dir

    cur = read_current(spark, sf001)
    state, prepared = pp.prepare(cur)
    prepared = prepared.persist()
    assert prepared.where(F.col("label").isNull()).count() == 0
    n_features = len(state.feature_order)
    assert n_features >= 12 + 11
    path = run_dir(spark, "test-prep")
    state.save(spark, path)
    loaded = pp.PreparationState.load(spark, path)
    assert loaded.feature_order == state.feature_order
    again = loaded.assemble(loaded.impute_encode(cur).where("label IS NOT NULL"))
    a = prepared.drop("split")
    assert again.select(*a.columns).exceptAll(a).count() == 0
    train = prepared.where("split = 'train'")
    stats = train.agg(*[F.avg(F.col("features")[i]).alias(f"f{i}") for i in range(n_features)]).first()
    assert all(abs(stats[f"f{i}"]) < 1e-9 for i in range(n_features))


def test_manifest_sizes_follow_labelled_rows(spark, sf001):
    from learnlytics.plans.features import map_completion_label_job

    n = map_completion_label_job(spark, sf001).where("label IS NOT NULL").count()
    m = pp.write_run_manifest_job(spark, sf001).first()
    assert (m["train_size"], m["val_size"], m["test_size"]) == split_sizes(n)
    assert m["regression_targets"] == ["Project_Grade", "Quiz_Score_Avg", "Progress_Percentage", "Satisfaction_Rating"]
    assert m["random_state"] == 42 and m["n_regression_targets"] == 4


def test_ordinal_codes_same_on_both_join_paths(spark, monkeypatch):
    from learnlytics.operators import joins
    from learnlytics.operators.encode import OrdinalEncoder

    df = spark.createDataFrame(
        [("k1", "City_2", "b"), ("k2", "City_10", "a"), ("k3", None, "b"), ("k4", "City_2", "B")],
        "Student_ID string, City string, Level string",
    )
    enc = OrdinalEncoder.fit(df, ["City", "Level"])
    small = {r["Student_ID"]: r["codes"] for r in enc.transform_map(df, key="Student_ID").collect()}
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    large = {r["Student_ID"]: r["codes"] for r in enc.transform_map(df, key="Student_ID").collect()}
    assert small == large
    assert small["k1"] == {"City": 1, "Level": 2} and small["k2"] == {"City": 0, "Level": 1}
    assert small["k3"]["City"] is None and small["k4"]["Level"] == 0


def test_a_hot_value_is_not_shuffled_to_its_code(spark, monkeypatch):
    from learnlytics.operators import encode, joins

    rows = [(i, "hot" if i % 10 else f"rare{i}", None if i % 2 else "x") for i in range(1000)]
    df = spark.createDataFrame(rows, "k long, a string, b string")
    enc = encode.OrdinalEncoder.fit(df, ["a", "b"])
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(encode, "COMMON_VALUES", 2)
    ranks = {v: n for n, v in enumerate(sorted({a for _, a, _ in rows}))}
    got = {r["k"]: (r["a"], r["b"]) for r in enc.transform(df, key="k").collect()}
    assert got == {k: (ranks[a], None if b is None else 0) for k, a, b in rows}


def test_ordinal_null_level(spark):
    from learnlytics.operators.encode import OrdinalEncoder

    df = spark.createDataFrame([("k1", "b"), ("k2", None), ("k3", "NA"), ("k4", "a")], "Student_ID string, City string")
    enc = OrdinalEncoder.fit(df, ["City"], null_token="nan")
    codes = {r["Student_ID"]: r["City"] for r in enc.transform(df).collect()}
    assert codes == {"k4": 0, "k1": 1, "k2": 2, "k3": 2}
